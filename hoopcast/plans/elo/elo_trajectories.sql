-- Both ratings before and after every rated game.
-- uses: elo_games=season_runs, elo_replay
SELECT
    game_seq, league, season, day_num, w_team_id, l_team_id,
    w_before, l_before, expected, w_after, l_after
FROM elo_replay
