-- Twenty passes of credit from losers to winners.
-- uses: result_sides
WITH RECURSIVE sides AS MATERIALIZED (
    SELECT
        *,
        count(DISTINCT team_id) OVER (PARTITION BY league, season) AS n,
        sum(1 - win) OVER (PARTITION BY league, season, team_id) AS losses
    FROM result_sides
    WHERE team_id <> opp_team_id
), passes (pass, league, season, team_id, losses, credit) AS (
    SELECT DISTINCT 0, league, season, team_id, losses, 1 / n FROM sides
    UNION ALL
    SELECT
        pass + 1, s.league, s.season, s.team_id, s.losses,
        0.15 / n + 0.85 * (sum(if(win = 1, credit / o.losses, 0)) + min(unbeaten) / n)
    FROM sides AS s
    JOIN (
        SELECT *, sum(if(losses = 0, credit, 0)) OVER (PARTITION BY league, season) AS unbeaten
        FROM passes
    ) AS o ON o.league = s.league AND o.season = s.season AND o.team_id = s.opp_team_id
    WHERE pass < 20
    GROUP BY pass, s.league, s.season, s.team_id, s.losses, n
)
SELECT league, season, team_id, credit FROM passes WHERE pass = 20
