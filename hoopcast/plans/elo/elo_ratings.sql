-- Each team's rating at the end of each season.
-- uses: elo_by_day
SELECT league, season, team_id, arg_max(elo, day_num) AS elo
FROM elo_by_day
GROUP BY league, season, team_id
