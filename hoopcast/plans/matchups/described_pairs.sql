-- The rows of `pairs` with both teams' features and the differences between them.
-- uses: team_features
WITH first_side AS (
    SELECT
        league, season, team_id AS team1, COLUMNS(* EXCLUDE (league, season, team_id)) AS "t1_\0"
    FROM team_features
), second_side AS (
    SELECT
        league, season, team_id AS team2, COLUMNS(* EXCLUDE (league, season, team_id)) AS "t2_\0"
    FROM team_features
)
SELECT
    *,
    t1_games - t2_games AS d_games,
    t1_wins - t2_wins AS d_wins,
    t1_win_pct - t2_win_pct AS d_win_pct,
    t1_avg_score - t2_avg_score AS d_avg_score,
    t1_avg_opp_score - t2_avg_opp_score AS d_avg_opp_score,
    t1_avg_margin - t2_avg_margin AS d_avg_margin,
    t1_median_margin - t2_median_margin AS d_median_margin,
    t1_avg_poss - t2_avg_poss AS d_avg_poss,
    t1_off_rtg - t2_off_rtg AS d_off_rtg,
    t1_def_rtg - t2_def_rtg AS d_def_rtg,
    t1_net_rtg - t2_net_rtg AS d_net_rtg,
    t1_efg - t2_efg AS d_efg,
    t1_opp_efg - t2_opp_efg AS d_opp_efg,
    t1_ts - t2_ts AS d_ts,
    t1_or_pct - t2_or_pct AS d_or_pct,
    t1_dr_pct - t2_dr_pct AS d_dr_pct,
    t1_to_pct - t2_to_pct AS d_to_pct,
    t1_ft_rate - t2_ft_rate AS d_ft_rate,
    t1_ast - t2_ast AS d_ast,
    t1_tov - t2_tov AS d_tov,
    t1_stl - t2_stl AS d_stl,
    t1_blk - t2_blk AS d_blk,
    t1_pf - t2_pf AS d_pf,
    t1_home_rate - t2_home_rate AS d_home_rate,
    t1_away_rate - t2_away_rate AS d_away_rate,
    t1_neutral_rate - t2_neutral_rate AS d_neutral_rate,
    t1_ots - t2_ots AS d_ots,
    t1_losses - t2_losses AS d_losses,
    t1_last10_win_pct - t2_last10_win_pct AS d_last10_win_pct,
    t1_last10_margin - t2_last10_margin AS d_last10_margin,
    t1_last10_off_rtg - t2_last10_off_rtg AS d_last10_off_rtg,
    t1_last10_def_rtg - t2_last10_def_rtg AS d_last10_def_rtg,
    t1_last10_net_rtg - t2_last10_net_rtg AS d_last10_net_rtg,
    t1_sos_win_pct - t2_sos_win_pct AS d_sos_win_pct,
    t1_elo - t2_elo AS d_elo,
    t1_mean_rank - t2_mean_rank AS d_mean_rank,
    t1_median_rank - t2_median_rank AS d_median_rank
FROM pairs
LEFT JOIN first_side USING (league, season, team1)
LEFT JOIN second_side USING (league, season, team2)
