-- Next-game prediction scores of nine settings.
-- uses: elo_games=sweep_runs, elo_replay
SELECT
    *,
    row_number() OVER (PARTITION BY league ORDER BY brier, k, home_advantage) = 1 AS is_best
FROM (
    SELECT
        league, k, home_advantage,
        count(*) AS games,
        avg(pow(1 - expected, 2)) AS brier,
        avg(-ln(expected)) AS log_loss
    FROM elo_replay
    GROUP BY league, k, home_advantage
)
