-- Both requested teams' mean margins against the opponents that they share.
-- uses: parse_requests, result_sides
WITH margins AS (
    SELECT league, season, team_id, opp_team_id, avg(margin) AS margin
    FROM result_sides
    WHERE margin IS NOT NULL
    GROUP BY league, season, team_id, opp_team_id
), compared AS (
    SELECT
        league, season, a.team_id AS team1, b.team_id AS team2,
        count(*) AS shared, avg(a.margin) AS t1_margin, avg(b.margin) AS t2_margin
    FROM margins AS a JOIN margins AS b USING (league, season, opp_team_id)
    WHERE opp_team_id NOT IN (a.team_id, b.team_id)
    GROUP BY league, season, team1, team2
)
SELECT season, team1, team2, league, coalesce(shared, 0) AS opponents, t1_margin, t2_margin
FROM (SELECT DISTINCT league, season, team1, team2 FROM parse_requests WHERE is_valid)
LEFT JOIN compared USING (league, season, team1, team2)
