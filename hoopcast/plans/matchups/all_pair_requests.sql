-- Every two teams of one circuit in each league's latest season.
-- uses: result_sides
WITH entrants AS (
    SELECT DISTINCT league, season, team_id, floor(team_id / 10000) AS circuit
    FROM result_sides
    QUALIFY season = max(season) OVER (PARTITION BY league) AND team_id NOT IN (1000, 3000)
), pairs AS (
    SELECT
        league, a.team_id AS team1, b.team_id AS team2, season,
        concat_ws('_', season, team1, team2) AS matchup_id
    FROM entrants AS a JOIN entrants AS b USING (league, season, circuit)
    WHERE a.team_id < b.team_id
)
SELECT *, coalesce(matchup_id IN (SELECT matchup_id FROM matchup_requests), false) AS is_requested
FROM pairs
