-- Wins, losses and points over the corrected games.
-- uses: apply_corrections
SELECT
    league, season, team_id,
    count(*) FILTER (won) AS wins,
    count(*) FILTER (NOT won) AS losses,
    coalesce(sum(scored), 0)::BIGINT AS points_for,
    coalesce(sum(allowed), 0)::BIGINT AS points_against
FROM (
    SELECT
        league, season,
        unnest([w_team_id, l_team_id]) AS team_id,
        unnest([true, false]) AS won,
        unnest([w_score, l_score]) AS scored,
        unnest([l_score, w_score]) AS allowed
    FROM apply_corrections
)
GROUP BY league, season, team_id
