-- Requested ids taken apart.
WITH fields AS (
    SELECT
        matchup_id,
        regexp_extract(
            matchup_id, '^ *([0-9]+) *_ *([0-9]+) *_ *([0-9]+) *(?:_|$)', ['a', 'b', 'c']
        ) AS part,
        try_cast(part['a'] AS INT) AS a,
        try_cast(part['b'] AS BIGINT) AS b,
        try_cast(part['c'] AS BIGINT) AS c
    FROM matchup_requests
)
SELECT
    matchup_id,
    a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AS is_valid,
    if(is_valid, if(b % 10000 < 3000, 'M', 'W'), NULL) AS league,
    if(is_valid, a, NULL) AS season,
    if(is_valid, b, NULL) AS team1,
    if(is_valid, c, NULL) AS team2
FROM fields
