-- One row per team-season and feature, unknown values included.
-- uses: team_features
SELECT *
FROM (
    SELECT league, season, team_id, COLUMNS(* EXCLUDE (league, season, team_id))::DOUBLE
    FROM team_features
)
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (league, season, team_id))))
