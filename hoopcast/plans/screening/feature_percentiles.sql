-- Six features placed among their league and season.
-- uses: feature_cells
SELECT
    league, season, team_id, feature,
    x AS feature_value,
    percent_rank() OVER (peers ORDER BY round(x, 6)) AS percentile,
    if(stddev_pop(x) OVER peers >= 1e-9, (x - avg(x) OVER peers) / stddev_pop(x) OVER peers, NULL)
        AS z_score
FROM feature_cells
WHERE x IS NOT NULL
    AND feature IN ('elo', 'off_rtg', 'def_rtg', 'net_rtg', 'last10_net_rtg', 'sos_win_pct')
WINDOW peers AS (PARTITION BY league, season, feature)
