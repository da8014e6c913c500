-- One row per tournament game and model input, unknown values included.
-- uses: training_matchups
SELECT *
FROM (SELECT league, season, target, COLUMNS('^(t1|t2|d)_')::DOUBLE FROM training_matchups)
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^(t1|t2|d)_')))
