-- Tournament games with the lower id first.
SELECT
    game_seq, league, season,
    least(w_team_id, l_team_id) AS team1,
    greatest(w_team_id, l_team_id) AS team2,
    (team1 = w_team_id)::INT AS target,
    season >= if(league = 'M', 2021, 2022) AS is_holdout
FROM tourney_results
