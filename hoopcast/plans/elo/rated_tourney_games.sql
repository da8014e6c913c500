-- Each tournament game with the winner's chance by end-of-season Elo.
-- uses: elo_ratings
SELECT
    g.*,
    w.elo IS NULL OR l.elo IS NULL AS is_unrated,
    coalesce(w.elo, 1500) AS rw,
    coalesce(l.elo, 1500) AS rl,
    1 / (1 + pow(10, (rl - rw) / 400)) AS p
FROM tourney_results AS g
LEFT JOIN elo_ratings AS w
    ON w.league = g.league AND w.season = g.season AND w.team_id = g.w_team_id
LEFT JOIN elo_ratings AS l
    ON l.league = g.league AND l.season = g.season AND l.team_id = g.l_team_id
