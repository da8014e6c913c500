-- The mean and median of each team's ranks on day 133.
SELECT
    season, team_id,
    count(ordinal_rank) AS ranks,
    avg(ordinal_rank) AS mean_rank,
    median(ordinal_rank) AS median_rank
FROM system_rankings
WHERE ranking_day_num = 133
GROUP BY season, team_id
