-- How each league played, per season and over all seasons.
-- uses: game_efficiency
SELECT
    league,
    coalesce(season::VARCHAR, 'all') AS period,
    count(*) AS games,
    len(list_distinct(list(w_team_id) || list(l_team_id))) AS teams,
    avg(w_score + l_score) AS avg_points,
    avg(w_score - l_score) AS avg_margin,
    avg(avg_poss) AS pace,
    sum(w_fga3 + l_fga3) FILTER (w_fga + l_fga IS NOT NULL)
        / nullif(sum(w_fga + l_fga) FILTER (w_fga3 + l_fga3 IS NOT NULL), 0) AS three_share,
    count(*) FILTER (w_loc = 'H') / nullif(count(*) FILTER (w_loc IN ('H', 'A')), 0)
        AS home_win_rate,
    count(*) FILTER (num_ot > 0) / nullif(count(num_ot), 0) AS overtime_rate
FROM detailed_results JOIN game_efficiency USING (game_seq, league, season)
WHERE win = 1
GROUP BY GROUPING SETS ((league, season), (league))
