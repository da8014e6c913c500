-- Twenty simultaneous corrections of every team's ratings for its opponents'.
-- uses: measured_games
WITH RECURSIVE sides AS MATERIALIZED (
    SELECT
        league, season, team_id, opp_team_id, off_rtg, def_rtg,
        avg(off_rtg) OVER (PARTITION BY league, season) AS m
    FROM measured_games
    WHERE off_rtg IS NOT NULL AND def_rtg IS NOT NULL
), passes (pass, league, season, team_id, games, adj_off, adj_def) AS (
    SELECT 0, league, season, team_id, count(*), min(m), min(m)
    FROM sides
    GROUP BY league, season, team_id
    UNION ALL
    SELECT
        pass + 1, s.league, s.season, s.team_id, count(*),
        min(m) + avg(off_rtg - adj_def), min(m) + avg(def_rtg - adj_off)
    FROM sides AS s
    JOIN passes AS o ON o.league = s.league AND o.season = s.season AND o.team_id = s.opp_team_id
    WHERE pass < 20
    GROUP BY pass, s.league, s.season, s.team_id
)
SELECT * EXCLUDE (pass), adj_off - adj_def AS adj_net FROM passes WHERE pass = 20
