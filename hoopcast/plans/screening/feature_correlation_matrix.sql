-- The correlation of every two features where both are known.
-- uses: feature_cells
SELECT
    league, a.feature AS feature_a, b.feature AS feature_b,
    regr_count(a.x, b.x)::BIGINT AS team_seasons,
    if(
        stddev_pop(a.x) FILTER (b.x IS NOT NULL) >= 1e-9
            AND stddev_pop(b.x) FILTER (a.x IS NOT NULL) >= 1e-9,
        corr(a.x, b.x),
        NULL
    ) AS correlation
FROM feature_cells AS a JOIN feature_cells AS b USING (league, season, team_id)
WHERE a.feature < b.feature
GROUP BY league, feature_a, feature_b
