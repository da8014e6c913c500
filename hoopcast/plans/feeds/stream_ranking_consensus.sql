-- The consensus of each system's newest rank for a team.
-- uses: edition_ranks
SELECT
    season, team_id,
    count(*) AS systems,
    avg(place) AS mean_rank,
    median(place) AS median_rank,
    max(ranking_day_num) AS newest_day
FROM (
    SELECT DISTINCT ON (season, team_id, system_name) *
    FROM edition_ranks
    ORDER BY ranking_day_num DESC
)
GROUP BY season, team_id
