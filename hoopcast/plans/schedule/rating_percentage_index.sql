-- Win rates of a team, of its opponents against others, and of their opponents.
-- uses: result_sides
WITH sides AS (
    SELECT
        *,
        (sum(1 - win) OVER opponent - sum(1 - win) OVER pair)
            / nullif(count(*) OVER opponent - count(*) OVER pair, 0) AS against_others
    FROM result_sides
    WHERE team_id <> opp_team_id
    WINDOW
        opponent AS (PARTITION BY league, season, opp_team_id),
        pair AS (PARTITION BY league, season, opp_team_id, team_id)
), rates AS (
    SELECT league, season, team_id AS opp_team_id, avg(against_others) AS rate
    FROM sides
    GROUP BY league, season, team_id
)
SELECT
    league, season, team_id,
    avg(win) AS win_pct,
    avg(against_others) AS opp_win_pct,
    avg(rate) AS opp_opp_win_pct,
    0.25 * win_pct + 0.5 * opp_win_pct + 0.25 * opp_opp_win_pct AS rpi
FROM sides JOIN rates USING (league, season, opp_team_id)
GROUP BY league, season, team_id
