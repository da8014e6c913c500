-- Each system's best known rank for a team in each edition.
SELECT season, system_name, team_id, ranking_day_num, min(ordinal_rank) AS place
FROM system_rankings
WHERE ordinal_rank IS NOT NULL
GROUP BY season, system_name, team_id, ranking_day_num
