-- Each result with the box scores filed from 12 hours before it to 48 hours after.
SELECT
    r.game_seq AS result_seq,
    b.game_seq AS box_seq,
    r.league, r.season,
    floor((epoch_us(b.reported_at) - epoch_us(r.reported_at)) / 1000000)::BIGINT AS delay_seconds,
    CASE WHEN b.game_seq IS NOT NULL
        THEN r.w_score IS NOT DISTINCT FROM b.w_score AND r.l_score IS NOT DISTINCT FROM b.l_score
    END AS scores_agree
FROM compact_results AS r
LEFT JOIN detailed_results AS b
    ON b.league = r.league AND b.season = r.season AND b.day_num = r.day_num
    AND b.w_team_id = r.w_team_id AND b.l_team_id = r.l_team_id
    AND b.reported_at BETWEEN r.reported_at - INTERVAL 12 HOUR AND r.reported_at + INTERVAL 48 HOUR
WHERE r.reported_at IS NOT NULL
