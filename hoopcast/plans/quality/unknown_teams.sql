-- Mentions of teams that the register lacks in that league.
SELECT
    source, league, team_id,
    count(*) AS mentions, min(season) AS first_season, max(season) AS last_season
FROM (
    SELECT 'compact_results', league, season, unnest([w_team_id, l_team_id]) FROM compact_results
    UNION ALL
    SELECT 'detailed_results', league, season, unnest([w_team_id, l_team_id]) FROM detailed_results
    UNION ALL
    SELECT 'tourney_results', league, season, unnest([w_team_id, l_team_id]) FROM tourney_results
    UNION ALL
    SELECT 'system_rankings', 'M', season, team_id FROM system_rankings
) AS mentioned (source, league, season, team_id)
ANTI JOIN teams USING (league, team_id)
GROUP BY source, league, team_id
