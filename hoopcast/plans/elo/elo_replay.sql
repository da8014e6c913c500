-- Plays the games of `elo_games` one at a time. Each value of `run` has a list of ratings.
WITH RECURSIVE scored AS (
    SELECT *, row_number() OVER (PARTITION BY run ORDER BY day_num, game_seq) AS turn
    FROM elo_games
    WHERE w_score IS NOT NULL AND l_score IS NOT NULL
), rosters AS MATERIALIZED (
    SELECT run, list_distinct(list(w_team_id) || list(l_team_id)) AS roster FROM scored GROUP BY run
), turns AS MATERIALIZED (
    SELECT
        run, turn,
        list_position(roster, w_team_id) AS w_slot,
        list_position(roster, l_team_id) AS l_slot,
        CASE w_loc WHEN 'H' THEN home_advantage WHEN 'A' THEN -home_advantage ELSE 0 END AS edge,
        k * ln(abs(w_score - l_score) + 1) AS weight
    FROM scored JOIN rosters USING (run)
), replay (run, turn, w_before, l_before, expected, ratings) AS (
    SELECT
        run, 0::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
        list_transform(roster, lambda team: 1500::DOUBLE)
    FROM rosters
    UNION ALL
    SELECT
        run, turn, rw, rl, e,
        list_transform(
            ratings,
            lambda r, slot:
                CASE slot WHEN l_slot THEN r - delta WHEN w_slot THEN r + delta ELSE r END
        )
    FROM (
        SELECT
            turns.*, ratings,
            ratings[w_slot] AS rw,
            ratings[l_slot] AS rl,
            1 / (1 + pow(10, -(rw + edge - rl) / 400)) AS e,
            weight * (1 - e) * 2.2 / (0.001 * (rw - rl) + 2.2) AS delta
        FROM replay JOIN turns ON turns.run = replay.run AND turns.turn = replay.turn + 1
    )
)
SELECT
    scored.*, edge, w_before, l_before, expected,
    ratings[w_slot] AS w_after, ratings[l_slot] AS l_after
FROM scored JOIN turns USING (run, turn) JOIN replay USING (run, turn)
