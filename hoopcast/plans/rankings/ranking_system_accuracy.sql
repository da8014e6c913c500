-- The share of games within a circuit that went to a system's better-ranked team.
-- uses: edition_ranks, result_sides
WITH ranked AS (
    SELECT season, system_name, game_seq, win, arg_max(place, ranking_day_num) AS place
    FROM result_sides JOIN edition_ranks USING (season, team_id)
    WHERE league = 'M' AND ranking_day_num < day_num
        AND floor(team_id / 10000) = floor(opp_team_id / 10000)
    GROUP BY season, system_name, game_seq, win
)
SELECT
    season, system_name,
    count(*) AS games,
    count(*) FILTER (w.place < l.place) AS correct,
    correct / games AS accuracy
FROM ranked AS w JOIN ranked AS l USING (season, system_name, game_seq)
WHERE w.win = 1 AND l.win = 0 AND w.place <> l.place
GROUP BY season, system_name
