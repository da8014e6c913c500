-- Possession-based measures of each side of each game.
-- uses: team_games
SELECT
    game_seq, win, league, season, team_id,
    fga - oreb + tov + 0.475::DOUBLE * fta AS poss,
    opp_fga - opp_oreb + opp_tov + 0.475::DOUBLE * opp_fta AS opp_poss,
    CASE WHEN poss + opp_poss < 2 THEN 1 ELSE (poss + opp_poss) / 2 END AS avg_poss,
    (fgm + fgm3 / 2) / nullif(fga, 0) AS efg,
    (opp_fgm + opp_fgm3 / 2) / nullif(opp_fga, 0) AS opp_efg,
    score / nullif(2 * (fga + 0.44::DOUBLE * fta), 0) AS ts,
    oreb / nullif(oreb + opp_dreb, 0) AS or_pct,
    dreb / nullif(dreb + opp_oreb, 0) AS dr_pct,
    tov / avg_poss AS to_pct,
    fta / nullif(fga, 0) AS ft_rate,
    100 * score / avg_poss AS off_rtg,
    100 * opp_score / avg_poss AS def_rtg,
    off_rtg - def_rtg AS net_rtg
FROM team_games
