-- Each rule that each box score breaks.
WITH counted AS (
    SELECT
        *,
        [
            w_fgm, w_fga, w_fgm3, w_fga3, w_ftm, w_fta, w_or, w_dr, w_ast, w_to, w_stl, w_blk, w_pf,
            l_fgm, l_fga, l_fgm3, l_fga3, l_ftm, l_fta, l_or, l_dr, l_ast, l_to, l_stl, l_blk, l_pf
        ] AS counts
    FROM detailed_results
), verdicts AS (
    SELECT
        game_seq, league, season,
        w_team_id = l_team_id AS same_team,
        w_score IS NULL OR l_score IS NULL AS missing_score,
        w_score <= l_score AS score_order,
        coalesce(w_loc, '') NOT IN ('H', 'A', 'N') AS bad_venue,
        list_count(counts) < 26 AS missing_count,
        list_min(counts) < 0 AS negative_count,
        w_fgm > w_fga OR w_fgm3 > w_fga3 OR w_ftm > w_fta
            OR l_fgm > l_fga OR l_fgm3 > l_fga3 OR l_ftm > l_fta AS made_over_attempted,
        w_score <> 2 * w_fgm + w_fgm3 + w_ftm
            OR l_score <> 2 * l_fgm + l_fgm3 + l_ftm AS points_mismatch
    FROM counted
)
SELECT game_seq, rule, league, season
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (game_seq, league, season)) INTO NAME rule VALUE broken)
WHERE broken
