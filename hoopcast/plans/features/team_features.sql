-- The 37 features of each team-season with a box score.
-- uses: season_record, season_profile, recent_form, schedule_strength
-- uses: elo_ratings, ranking_consensus
SELECT
    league, season, team_id, games, wins, win_pct,
    season_profile.* EXCLUDE (league, season, team_id),
    losses,
    recent_form.* EXCLUDE (league, season, team_id, games_used),
    sos_win_pct, elo, mean_rank, median_rank
FROM season_record
JOIN season_profile USING (league, season, team_id)
JOIN recent_form USING (league, season, team_id)
JOIN schedule_strength USING (league, season, team_id)
LEFT JOIN elo_ratings USING (league, season, team_id)
LEFT JOIN (SELECT 'M' AS league, * FROM ranking_consensus) USING (league, season, team_id)
