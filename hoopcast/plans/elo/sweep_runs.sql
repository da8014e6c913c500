-- The reported games once for each step size and home advantage.
SELECT *, concat_ws(' ', league, season, k, home_advantage) AS run
FROM (
    SELECT *, unnest([0, 70, 140]) AS home_advantage
    FROM (SELECT *, unnest([10, 20, 40]) AS k FROM compact_results)
)
