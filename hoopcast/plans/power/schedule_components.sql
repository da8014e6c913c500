-- The lowest id and the number of all teams that each team can reach through games.
-- uses: result_sides
WITH RECURSIVE reach (league, season, team_id, reached) AS (
    SELECT league, season, team_id, team_id FROM result_sides WHERE team_id NOT IN (1000, 3000)
    UNION
    SELECT r.league, r.season, r.team_id, s.opp_team_id
    FROM reach AS r
    JOIN result_sides AS s ON s.league = r.league AND s.season = r.season AND s.team_id = r.reached
    WHERE s.opp_team_id NOT IN (1000, 3000)
)
SELECT league, season, team_id, min(reached) AS component_id, count(*) AS component_size
FROM reach
GROUP BY league, season, team_id
