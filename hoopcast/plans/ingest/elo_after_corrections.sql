-- Final ratings without and with the corrections.
-- uses: elo_games=correction_runs, elo_replay, elo_sides
SELECT
    league, season, team_id,
    arg_max(elo, turn) FILTER (NOT is_corrected) AS elo_before,
    arg_max(elo, turn) FILTER (is_corrected) AS elo_after
FROM elo_sides
GROUP BY league, season, team_id
