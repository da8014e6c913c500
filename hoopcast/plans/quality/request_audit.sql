-- The distinct ids that are repeated or flagged.
-- uses: parse_requests, season_record
SELECT
    coalesce(matchup_id, '') AS matchup_id,
    count(*) AS copies,
    bool_or(NOT is_valid) AS malformed,
    bool_or(is_valid AND team1 >= team2) AS misordered,
    bool_or(is_valid AND (team1 % 10000 < 3000) <> (team2 % 10000 < 3000)) AS cross_league,
    bool_or(is_valid AND (a.games IS NULL OR b.games IS NULL)) AS no_features
FROM parse_requests AS r
LEFT JOIN season_record AS a ON a.league = r.league AND a.season = r.season AND a.team_id = team1
LEFT JOIN season_record AS b ON b.league = r.league AND b.season = r.season AND b.team_id = team2
GROUP BY coalesce(matchup_id, '')
HAVING copies > 1 OR malformed OR misordered OR cross_league OR no_features
