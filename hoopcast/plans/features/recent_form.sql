-- Means over the last ten games of each team-season.
-- uses: last_n_games
SELECT
    league, season, team_id,
    count(*) AS games_used,
    avg(win) AS last10_win_pct,
    avg(score_diff) AS last10_margin,
    avg(off_rtg) AS last10_off_rtg,
    avg(def_rtg) AS last10_def_rtg,
    avg(net_rtg) AS last10_net_rtg
FROM last_n_games
GROUP BY league, season, team_id
