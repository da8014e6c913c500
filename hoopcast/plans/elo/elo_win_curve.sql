-- Isotonic regression by its closed form: the highest start of the lowest end of a pooled rate.
-- uses: elo_games=season_runs, elo_replay
WITH tallies AS (
    SELECT
        league,
        floor(abs(w_before + edge - l_before) + 0.5)::INT AS gap,
        count(*) AS games,
        count(*) FILTER (w_before + edge - l_before > 0) AS favourite_wins
    FROM elo_replay
    WHERE gap > 0
    GROUP BY league, gap
), pools AS (
    SELECT
        league, a.gap AS first_gap, b.gap,
        sum(b.favourite_wins) OVER pool / sum(b.games) OVER pool AS rate
    FROM tallies AS a JOIN tallies AS b USING (league)
    WHERE a.gap <= b.gap
    WINDOW pool AS (PARTITION BY league, a.gap ORDER BY b.gap)
), lowest AS (
    SELECT league, gap, min(rate) OVER (PARTITION BY league, first_gap ORDER BY gap DESC) AS rate
    FROM pools
)
SELECT league, gap, games, favourite_wins, max(rate) AS win_chance
FROM tallies JOIN lowest USING (league, gap)
GROUP BY league, gap, games, favourite_wins
