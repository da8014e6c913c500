-- The consensus of each system's most recent rank on every seventh day.
-- uses: edition_ranks
SELECT
    season, team_id, checkpoint_day,
    count(*) AS systems,
    avg(place) AS mean_rank,
    median(place) AS median_rank,
    min(place) AS best_rank,
    max(place) AS worst_rank
FROM (
    SELECT season, team_id, checkpoint_day, arg_max(place, ranking_day_num) AS place
    FROM (SELECT *, unnest(range(7, 134, 7))::INT AS checkpoint_day FROM edition_ranks)
    WHERE ranking_day_num <= checkpoint_day
    GROUP BY season, team_id, checkpoint_day, system_name
)
GROUP BY season, team_id, checkpoint_day
