-- The median of each input over each league's training seasons, and over all its seasons.
-- uses: input_cells
SELECT
    league, fit, feature,
    count(x) AS known,
    count(*) - count(x) AS missing,
    median(x) AS median,
    count(x) = 0 AS dropped
FROM (SELECT *, unnest(['validation', 'final']) AS fit FROM input_cells)
WHERE fit = 'final' OR season < if(league = 'M', 2021, 2022)
GROUP BY league, fit, feature
