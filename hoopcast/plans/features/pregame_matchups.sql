-- Each game with both teams' figures from strictly earlier days.
-- uses: measured_games, elo_by_day
WITH mornings AS (
    SELECT
        today.*,
        count(past.win) AS games,
        avg(past.win) AS win_pct,
        avg(past.net_rtg) AS net_rtg,
        today.day_num - max(past.day_num) AS rest_days
    FROM (SELECT DISTINCT league, season, team_id, day_num FROM measured_games) AS today
    LEFT JOIN measured_games AS past
        ON past.league = today.league AND past.season = today.season
        AND past.team_id = today.team_id AND past.day_num < today.day_num
    GROUP BY today.league, today.season, today.team_id, today.day_num
), rated AS (
    SELECT m.*, coalesce(e.elo, 1500) AS elo
    FROM mornings AS m
    ASOF LEFT JOIN elo_by_day AS e
        ON e.league = m.league AND e.season = m.season
        AND e.team_id = m.team_id AND m.day_num > e.day_num
)
SELECT
    g.game_seq, g.league, g.season, g.day_num,
    a.team_id AS team1, b.team_id AS team2,
    (a.team_id = g.w_team_id)::INT AS target,
    CASE g.w_loc WHEN 'H' THEN 1 WHEN 'A' THEN -1 ELSE 0 END * (2 * target - 1) AS venue,
    a.games AS t1_games, a.win_pct AS t1_win_pct, a.net_rtg AS t1_net_rtg,
    a.rest_days AS t1_rest_days, a.elo AS t1_elo,
    b.games AS t2_games, b.win_pct AS t2_win_pct, b.net_rtg AS t2_net_rtg,
    b.rest_days AS t2_rest_days, b.elo AS t2_elo
FROM detailed_results AS g
JOIN rated AS a ON a.league = g.league AND a.season = g.season AND a.day_num = g.day_num
    AND a.team_id = least(g.w_team_id, g.l_team_id)
JOIN rated AS b ON b.league = g.league AND b.season = g.season AND b.day_num = g.day_num
    AND b.team_id = greatest(g.w_team_id, g.l_team_id)
