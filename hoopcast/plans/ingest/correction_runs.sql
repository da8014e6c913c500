-- Every season's games as first reported and as corrected, as separate Elo runs.
-- uses: apply_corrections
SELECT *, 20 AS k, 70 AS home_advantage, concat_ws(' ', league, season, is_corrected) AS run
FROM (
    SELECT *, false AS is_corrected FROM compact_results
    UNION ALL BY NAME
    SELECT *, true AS is_corrected FROM apply_corrections
)
