-- The games that stand once each one's latest change is applied.
WITH deciding AS (
    SELECT DISTINCT ON (game_seq) *
    FROM result_corrections
    ORDER BY reported_at DESC, correction_id DESC
)
SELECT * EXCLUDE (reported_at), 'unchanged' AS state, NULL::BIGINT AS correction_id
FROM compact_results ANTI JOIN deciding USING (game_seq)
UNION ALL BY NAME
SELECT
    * EXCLUDE (is_void, reported_at),
    if(game_seq IN (SELECT game_seq FROM compact_results), 'replaced', 'added') AS state
FROM deciding
WHERE NOT is_void
