-- The gap and correlation between two systems' ranks on day 133.
-- uses: edition_ranks
SELECT
    season, a.system_name AS system_a, b.system_name AS system_b,
    count(*) AS teams,
    avg(abs(a.place - b.place)) AS mean_gap,
    if(var_pop(a.place) > 0 AND var_pop(b.place) > 0, corr(a.place, b.place), NULL) AS correlation
FROM edition_ranks AS a JOIN edition_ranks AS b USING (season, team_id, ranking_day_num)
WHERE ranking_day_num = 133 AND a.system_name < b.system_name
GROUP BY season, system_a, system_b
HAVING count(*) >= 10
