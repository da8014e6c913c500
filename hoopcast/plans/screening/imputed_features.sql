-- The training table with each league's medians in place of nulls.
-- uses: training_matchups
SELECT
    game_seq, league, season, team1, team2, target,
    coalesce(
        COLUMNS('^(?:t1|t2|d)_.*'), median(COLUMNS('^(?:t1|t2|d)_.*')) OVER (PARTITION BY league)
    ) AS "\0"
FROM training_matchups
