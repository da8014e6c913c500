-- The mean of the opponent's win rate over a team's games.
-- uses: team_games, season_record
SELECT g.league, g.season, g.team_id, avg(o.win_pct) AS sos_win_pct
FROM team_games AS g
JOIN season_record AS o ON o.league = g.league AND o.season = g.season AND o.team_id = g.opp_team_id
GROUP BY g.league, g.season, g.team_id
