-- Record and net rating of each team-season by venue.
-- uses: measured_games
SELECT *
FROM (
    SELECT
        league, season, team_id, nullif(win, 0) AS won, net_rtg,
        CASE loc WHEN 'H' THEN 'home' WHEN 'A' THEN 'away' WHEN 'N' THEN 'neutral'
            ELSE 'unknown' END AS venue
    FROM measured_games
)
PIVOT (
    count(*) AS games, count(won) AS wins, avg(net_rtg) AS net_rtg
    FOR venue IN ('home', 'away', 'neutral', 'unknown')
    GROUP BY league, season, team_id
)
