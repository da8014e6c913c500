-- Runs of equal results, found as constant differences of two row numbers.
-- uses: result_sides
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY league, season, team_id ORDER BY day_num, win DESC, game_seq
        ) AS game_no,
        row_number() OVER (PARTITION BY league, season, team_id, win ORDER BY day_num, game_seq)
            AS result_no
    FROM result_sides
), streaks AS (
    SELECT
        league, season, team_id, win,
        count(*) AS games, min(day_num) AS start_day, max(game_no) AS last_game
    FROM numbered
    GROUP BY league, season, team_id, win, game_no - result_no
)
SELECT
    league, season, team_id,
    max(games * win) AS longest_win_streak,
    max(games * (1 - win)) AS longest_loss_streak,
    first(start_day ORDER BY games DESC, start_day) FILTER (win = 1) AS best_start_day,
    last(games * (2 * win - 1) ORDER BY last_game) AS closing_streak
FROM streaks
GROUP BY league, season, team_id
