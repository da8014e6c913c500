-- The five nearest earlier team-seasons of each current team, by comparing with all of them.
-- uses: season_profile
WITH cells AS (
    SELECT league, season, team_id, unnest(xs) AS x, generate_subscripts(xs, 1) AS axis
    FROM (
        SELECT *, [avg_poss, off_rtg, def_rtg, efg, opp_efg, or_pct, to_pct, ft_rate] AS xs
        FROM season_profile
    )
    WHERE list_count(xs) = 8 AND team_id NOT IN (1000, 3000)
), scores AS (
    SELECT
        *,
        if(stddev_pop(x) OVER peers >= 1e-9, (x - avg(x) OVER peers) / stddev_pop(x) OVER peers, 0)
            AS z
    FROM cells
    WINDOW peers AS (PARTITION BY league, axis)
), points AS (
    SELECT league, season, team_id, list(z ORDER BY axis) AS point FROM scores GROUP BY ALL
), distances AS (
    SELECT
        league, a.season, a.team_id, b.season AS similar_season, b.team_id AS similar_team_id,
        list_distance(a.point, b.point) AS distance
    FROM points AS a
    JOIN (SELECT league, max(season) AS latest FROM season_profile GROUP BY league) USING (league)
    JOIN points AS b USING (league)
    WHERE a.season = latest AND b.season < latest
)
SELECT
    league, season, team_id,
    row_number() OVER (
        PARTITION BY league, team_id ORDER BY distance, similar_season, similar_team_id
    )::INT AS place,
    similar_season, similar_team_id, distance
FROM distances
QUALIFY place <= 5
