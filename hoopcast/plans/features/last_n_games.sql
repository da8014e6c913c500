-- The last ten games of each team-season.
-- uses: measured_games
SELECT
    league, season, team_id,
    row_number() OVER (
        PARTITION BY league, season, team_id ORDER BY day_num DESC, win, game_seq DESC
    )::INT AS recency,
    game_seq, day_num, opp_team_id, win, score_diff, off_rtg, def_rtg, net_rtg
FROM measured_games
QUALIFY recency <= 10
