-- The reports of every seven-day period.
SELECT
    league,
    reported_at::DATE - days_back AS start_date,
    count(*) AS reports,
    avg(w_score + l_score) AS avg_points,
    count(*) FILTER (reported_at::DATE > make_date(season - 1, 11, 1) + day_num + 1) AS late_reports
FROM (SELECT *, unnest(range(7))::INT AS days_back FROM compact_results)
WHERE reported_at IS NOT NULL
GROUP BY league, start_date
