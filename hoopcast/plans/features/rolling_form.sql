-- Means over each game of a team and the nine before it.
-- uses: measured_games
SELECT
    game_seq, win, league, season, team_id,
    row_number() OVER span AS game_no,
    avg(win) OVER span AS form_win_pct,
    avg(score_diff) OVER span AS form_margin,
    avg(net_rtg) OVER span AS form_net_rtg
FROM measured_games
WINDOW span AS (
    PARTITION BY league, season, team_id ORDER BY day_num, win DESC, game_seq ROWS 9 PRECEDING
)
