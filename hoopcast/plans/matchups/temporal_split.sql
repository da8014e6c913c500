-- The two sides of each league's holdout.
-- uses: matchup_labels
SELECT
    league,
    count(*) FILTER (NOT is_holdout) AS train_games,
    count(*) FILTER (is_holdout) AS holdout_games,
    avg(target) FILTER (NOT is_holdout) AS train_win_rate,
    avg(target) FILTER (is_holdout) AS holdout_win_rate,
    train_games > 0 AND holdout_games > 0 AS can_validate
FROM matchup_labels
GROUP BY league
