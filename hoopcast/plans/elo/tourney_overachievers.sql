-- Tournament wins against the sum of a team's chances.
-- uses: rated_tourney_games
SELECT
    league, season, team_id,
    count(*) AS games,
    count(*) FILTER (won) AS wins,
    sum(chance) AS expected_wins,
    wins - expected_wins AS wins_above
FROM (
    SELECT
        league, season,
        unnest([w_team_id, l_team_id]) AS team_id,
        unnest([true, false]) AS won,
        unnest([p, 1 - p]) AS chance
    FROM rated_tourney_games
)
GROUP BY league, season, team_id
