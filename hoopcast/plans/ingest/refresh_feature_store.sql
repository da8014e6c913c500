-- The full feature table, with the games that had been reported before February 2025.
-- uses: team_features
WITH early AS (
    SELECT league, season, unnest([w_team_id, l_team_id]) AS team_id
    FROM detailed_results
    WHERE reported_at IS NULL OR reported_at < TIMESTAMP '2025-02-01'
)
SELECT
    league, season, team_id,
    coalesce(early_games, 0) AS games_before,
    team_features.* EXCLUDE (league, season, team_id)
FROM team_features
LEFT JOIN (SELECT *, count(*) AS early_games FROM early GROUP BY ALL)
    USING (league, season, team_id)
