-- The first issue of each game that the two sources do not report alike.
WITH compact AS (
    SELECT DISTINCT ON (league, season, day_num, w_team_id, l_team_id)
        *, count(*) OVER (PARTITION BY league, season, day_num, w_team_id, l_team_id) AS reports
    FROM compact_results SEMI JOIN detailed_results USING (league, season)
    ORDER BY game_seq
), detailed AS (
    SELECT DISTINCT ON (league, season, day_num, w_team_id, l_team_id)
        *, count(*) OVER (PARTITION BY league, season, day_num, w_team_id, l_team_id) AS reports
    FROM detailed_results
    ORDER BY game_seq
)
SELECT
    league, season, day_num, w_team_id, l_team_id,
    coalesce(c.reports, 0) AS compact_rows,
    coalesce(d.reports, 0) AS detailed_rows,
    CASE
        WHEN d.reports IS NULL THEN 'only_compact'
        WHEN c.reports IS NULL THEN 'only_detailed'
        WHEN c.w_score IS DISTINCT FROM d.w_score OR c.l_score IS DISTINCT FROM d.l_score
            THEN 'score_differs'
        WHEN c.w_loc IS DISTINCT FROM d.w_loc THEN 'venue_differs'
        WHEN c.reports > 1 OR d.reports > 1 THEN 'repeated'
    END AS issue
FROM compact AS c FULL JOIN detailed AS d USING (league, season, day_num, w_team_id, l_team_id)
WHERE issue IS NOT NULL
