-- The record and the latest meeting of every two teams that have met.
SELECT
    league,
    least(w_team_id, l_team_id) AS team1,
    greatest(w_team_id, l_team_id) AS team2,
    count(*) AS meetings,
    count(*) FILTER (is_tourney) AS tourney_meetings,
    count(*) FILTER (w_team_id < l_team_id) AS team1_wins,
    avg(if(w_team_id < l_team_id, w_score - l_score, l_score - w_score)) AS avg_margin,
    max(season) AS last_season,
    last(w_team_id ORDER BY season, day_num, is_tourney, game_seq) AS last_winner
FROM (
    SELECT *, false AS is_tourney FROM compact_results
    UNION ALL
    SELECT *, true FROM tourney_results
)
WHERE w_team_id <> l_team_id
GROUP BY league, team1, team2
