-- Recent form with the days that it spans.
-- uses: last_n_games, recent_form
SELECT league, season, team_id, games_used, from_day, to_day, COLUMNS('^last10_')
FROM recent_form
JOIN (
    SELECT league, season, team_id, min(day_num) AS from_day, max(day_num) AS to_day
    FROM last_n_games
    GROUP BY league, season, team_id
) USING (league, season, team_id)
