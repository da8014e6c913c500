-- The 25 best-rated teams of each season.
-- uses: team_features
SELECT
    f.league, season,
    row_number() OVER (PARTITION BY f.league, season ORDER BY elo DESC, team_id)::INT AS place,
    team_id, team_name, elo, wins, losses, net_rtg, last10_win_pct, sos_win_pct, mean_rank
FROM team_features AS f LEFT JOIN teams USING (team_id)
WHERE elo IS NOT NULL AND team_id NOT IN (1000, 3000)
QUALIFY place <= 25
