-- Every regular-season result from both sides.
SELECT
    game_seq, league, season, day_num,
    unnest([1, 0]) AS win,
    unnest([w_team_id, l_team_id]) AS team_id,
    unnest([l_team_id, w_team_id]) AS opp_team_id,
    unnest([w_score - l_score, l_score - w_score]) AS margin
FROM compact_results
