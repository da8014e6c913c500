-- Rating, place and movement on every seventh day.
-- uses: elo_by_day
WITH weekly AS (
    SELECT league, season, checkpoint_day, team_id, arg_max(elo, day_num) AS elo
    FROM (SELECT *, unnest(range(7, 134, 7))::INT AS checkpoint_day FROM elo_by_day)
    WHERE day_num <= checkpoint_day
    GROUP BY league, season, checkpoint_day, team_id
), placed AS (
    SELECT
        *,
        rank() OVER (PARTITION BY league, season, checkpoint_day ORDER BY round(elo, 6) DESC)
            AS place
    FROM weekly
)
SELECT
    *,
    lag(place) OVER (PARTITION BY league, season, team_id ORDER BY checkpoint_day) - place
        AS places_gained
FROM placed
