-- Each team's rated appearances and its rating after the last.
-- uses: elo_games=season_runs, elo_replay, elo_sides
SELECT league, season, team_id, count(*) AS games, arg_max(elo, turn) AS elo
FROM elo_sides
GROUP BY league, season, team_id
