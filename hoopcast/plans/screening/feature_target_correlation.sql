-- Coverage of each input and its relation to the outcome.
-- uses: input_cells
SELECT
    league, feature,
    count(x) AS known,
    1 - count(x) / count(*) AS missing_share,
    avg(x) FILTER (target = 1) AS mean_if_won,
    avg(x) FILTER (target = 0) AS mean_if_lost,
    if(
        stddev_pop(x) >= 1e-9 AND stddev_pop(target) FILTER (x IS NOT NULL) >= 1e-9,
        corr(x, target),
        NULL
    ) AS correlation
FROM input_cells
GROUP BY league, feature
