-- Record, efficiency and last day of each team-season.
-- uses: team_games, season_record, season_profile
SELECT
    league, season, team_id, games, wins, win_pct,
    avg_margin, avg_poss, off_rtg, def_rtg, net_rtg, efg, last_day
FROM season_record
JOIN season_profile USING (league, season, team_id)
JOIN (SELECT league, season, team_id, max(day_num) AS last_day FROM team_games GROUP BY ALL)
    USING (league, season, team_id)
