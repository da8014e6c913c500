-- Each valid request with its clipped Elo chance, numbered in the order of its text.
-- uses: parse_requests, elo_ratings
SELECT
    row_number() OVER (ORDER BY matchup_id) AS line_no,
    matchup_id,
    least(
        greatest(1 / (1 + pow(10, (coalesce(b.elo, 1500) - coalesce(a.elo, 1500)) / 400)), 0.02),
        0.98
    ) AS pred
FROM parse_requests AS r
LEFT JOIN elo_ratings AS a ON a.league = r.league AND a.season = r.season AND a.team_id = team1
LEFT JOIN elo_ratings AS b ON b.league = r.league AND b.season = r.season AND b.team_id = team2
WHERE is_valid
