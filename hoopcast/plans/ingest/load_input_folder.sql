-- What each of the ten input files holds. Empty text comes back from a CSV file as null.
WITH loaded (source, league, season, points, cells) AS (
    SELECT 'teams', league, NULL, NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM teams
    UNION ALL
    SELECT 'compact_results', league, season, [w_score, l_score], [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM compact_results
    UNION ALL
    SELECT 'detailed_results', league, season, [w_score, l_score], [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM detailed_results
    UNION ALL
    SELECT 'tourney_results', league, season, [w_score, l_score], [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM tourney_results
    UNION ALL
    SELECT 'system_rankings', 'M', season, NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM system_rankings
    UNION ALL
    SELECT 'matchup_requests', 'all', NULL, NULL, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM matchup_requests
), files (source, league) AS (
    VALUES
        ('teams', 'M'), ('teams', 'W'),
        ('compact_results', 'M'), ('compact_results', 'W'),
        ('detailed_results', 'M'), ('detailed_results', 'W'),
        ('tourney_results', 'M'), ('tourney_results', 'W'),
        ('system_rankings', 'M'), ('matchup_requests', 'all')
)
SELECT
    source, league,
    count(cells) AS row_count,
    coalesce(sum(len(list_filter(cells, lambda cell: coalesce(cell, '') = ''))), 0)::BIGINT
        AS null_cells,
    min(season) AS first_season,
    max(season) AS last_season,
    sum(list_sum(points))::BIGINT AS points
FROM files LEFT JOIN loaded USING (source, league)
GROUP BY source, league
