-- Per-game means of each team-season, and its median margin.
-- uses: measured_games
SELECT
    league, season, team_id,
    avg(score) AS avg_score, avg(opp_score) AS avg_opp_score,
    avg(score_diff) AS avg_margin, median(score_diff) AS median_margin,
    avg(avg_poss) AS avg_poss,
    avg(off_rtg) AS off_rtg, avg(def_rtg) AS def_rtg, avg(net_rtg) AS net_rtg,
    avg(efg) AS efg, avg(opp_efg) AS opp_efg, avg(ts) AS ts,
    avg(or_pct) AS or_pct, avg(dr_pct) AS dr_pct, avg(to_pct) AS to_pct, avg(ft_rate) AS ft_rate,
    avg(ast) AS ast, avg(tov) AS tov, avg(stl) AS stl, avg(blk) AS blk, avg(pf) AS pf,
    avg(is_home) AS home_rate, avg(is_away) AS away_rate, avg(is_neutral) AS neutral_rate,
    avg(num_ot) AS ots
FROM measured_games
GROUP BY league, season, team_id
