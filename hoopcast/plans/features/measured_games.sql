-- Each side of each game with its measures.
-- uses: team_games, game_efficiency
SELECT * FROM team_games JOIN game_efficiency USING (game_seq, win, league, season, team_id)
