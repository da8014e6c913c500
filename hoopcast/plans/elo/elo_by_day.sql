-- Each team's rating at the end of each day on which it played.
-- uses: elo_games=season_runs, elo_replay, elo_sides
SELECT league, season, team_id, day_num, arg_max(elo, turn) AS elo
FROM elo_sides
GROUP BY league, season, team_id, day_num
