-- The twenty least expected wins of each season.
-- uses: elo_games=season_runs, elo_replay
SELECT
    g.league, season,
    row_number() OVER (PARTITION BY g.league, season ORDER BY expected, game_seq)::INT AS place,
    game_seq, day_num, w_team_id, l_team_id,
    w.team_name AS winner_name,
    l.team_name AS loser_name,
    w_score - l_score AS margin,
    expected
FROM elo_replay AS g
LEFT JOIN teams AS w ON w.team_id = w_team_id
LEFT JOIN teams AS l ON l.team_id = l_team_id
QUALIFY place <= 20
