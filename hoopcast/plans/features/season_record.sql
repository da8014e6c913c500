-- Games, wins and losses of each team-season.
-- uses: team_games
SELECT
    league, season, team_id,
    count(*) AS games,
    count(*) FILTER (win = 1) AS wins,
    count(*) FILTER (win = 0) AS losses,
    wins / games AS win_pct
FROM team_games
GROUP BY league, season, team_id
