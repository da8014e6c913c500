-- Every box score from the winner's and from the loser's side.
SELECT
    *,
    score - opp_score AS score_diff,
    (loc IS NOT DISTINCT FROM 'H')::INT AS is_home,
    (loc IS NOT DISTINCT FROM 'A')::INT AS is_away,
    (loc IS NOT DISTINCT FROM 'N')::INT AS is_neutral
FROM (
    SELECT
        game_seq, 1, league, season, day_num, w_team_id, l_team_id, w_score, l_score,
        w_loc, num_ot,
        w_fgm, w_fga, w_fgm3, w_fga3, w_ftm, w_fta, w_or, w_dr, w_ast, w_to, w_stl, w_blk, w_pf,
        l_fgm, l_fga, l_fgm3, l_fga3, l_ftm, l_fta, l_or, l_dr, l_ast, l_to, l_stl, l_blk, l_pf
    FROM detailed_results
    UNION ALL
    SELECT
        game_seq, 0, league, season, day_num, l_team_id, w_team_id, l_score, w_score,
        CASE w_loc WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' WHEN 'N' THEN 'N' END, num_ot,
        l_fgm, l_fga, l_fgm3, l_fga3, l_ftm, l_fta, l_or, l_dr, l_ast, l_to, l_stl, l_blk, l_pf,
        w_fgm, w_fga, w_fgm3, w_fga3, w_ftm, w_fta, w_or, w_dr, w_ast, w_to, w_stl, w_blk, w_pf
    FROM detailed_results
) AS sides (
    game_seq, win, league, season, day_num, team_id, opp_team_id, score, opp_score, loc, num_ot,
    fgm, fga, fgm3, fga3, ftm, fta, oreb, dreb, ast, tov, stl, blk, pf,
    opp_fgm, opp_fga, opp_fgm3, opp_fga3, opp_ftm, opp_fta, opp_oreb, opp_dreb,
    opp_ast, opp_tov, opp_stl, opp_blk, opp_pf
)
