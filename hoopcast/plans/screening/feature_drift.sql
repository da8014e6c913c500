-- The largest gap between the distributions of the latest season and of all earlier ones.
-- uses: feature_cells
WITH sides AS (
    SELECT
        league, feature, x,
        if(season = max(season) OVER (PARTITION BY league), x, NULL) AS latest,
        if(season < max(season) OVER (PARTITION BY league), x, NULL) AS earlier
    FROM feature_cells
), shares AS (
    SELECT
        *,
        count(latest) OVER up_to / nullif(count(latest) OVER whole, 0)
            - count(earlier) OVER up_to / nullif(count(earlier) OVER whole, 0) AS gap
    FROM sides
    WINDOW
        whole AS (PARTITION BY league, feature),
        up_to AS (PARTITION BY league, feature ORDER BY round(x, 6))
)
SELECT
    league, feature,
    count(latest) AS latest_known,
    count(earlier) AS earlier_known,
    avg(latest) AS latest_mean,
    avg(earlier) AS earlier_mean,
    max(abs(gap)) AS max_gap
FROM shares
GROUP BY league, feature
