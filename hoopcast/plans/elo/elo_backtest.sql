-- Elo's scores on each tournament.
-- uses: rated_tourney_games
SELECT
    league, season,
    count(*) AS games,
    count(*) FILTER (is_unrated) AS unrated_games,
    avg(pow(1 - p, 2)) AS brier,
    avg(-ln(p)) AS log_loss,
    avg(CASE WHEN rw > rl THEN 1 WHEN rw = rl THEN 0.5 ELSE 0 END) AS accuracy
FROM rated_tourney_games
GROUP BY league, season
