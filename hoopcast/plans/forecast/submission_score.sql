-- The Elo forecast file's scores on the tournament games that it covers.
-- uses: elo_baseline_submission, parse_requests, matchup_labels
WITH chances AS (
    SELECT
        league, season,
        least(r.team1, r.team2) AS team1,
        greatest(r.team1, r.team2) AS team2,
        avg(if(r.team1 <= r.team2, pred, 1 - pred)) AS pred
    FROM elo_baseline_submission
    JOIN (SELECT DISTINCT * FROM parse_requests) AS r USING (matchup_id)
    GROUP BY ALL
)
SELECT
    league, season,
    count(*) AS games,
    count(pred) AS forecast_games,
    avg(pow(pred - target, 2)) AS brier,
    avg(-ln(if(target = 1, pred, 1 - pred))) AS log_loss
FROM matchup_labels LEFT JOIN chances USING (league, season, team1, team2)
GROUP BY league, season
