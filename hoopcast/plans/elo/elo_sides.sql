-- Each team's rating after each of its games in `elo_replay`.
SELECT *, unnest([w_team_id, l_team_id]) AS team_id, unnest([w_after, l_after]) AS elo
FROM elo_replay
