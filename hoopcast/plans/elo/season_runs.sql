-- The reported games with the standard settings, one run per league and season.
SELECT *, 20 AS k, 70 AS home_advantage, concat_ws(' ', league, season) AS run
FROM compact_results
