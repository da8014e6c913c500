-- The first report of each game.
SELECT * EXCLUDE (reported_at)
FROM compact_results
QUALIFY game_seq = min(game_seq) OVER (PARTITION BY league, season, day_num, w_team_id, l_team_id)
