SELECT municipality, count(listed) > 0 AS listed, count(in_panel) AS weather_days,
    greatest(count(in_panel) - 8, 0) AS feature_rows,
    coalesce(sum(notified), 0)::BIGINT AS cases,
    coalesce(sum(in_panel), 0)::BIGINT AS panel_cases,
    coalesce(sum(lost_cases), 0)::BIGINT AS cases_in_gaps,
    cases - panel_cases - cases_in_gaps AS cases_outside
FROM (
    SELECT municipality, cases AS notified FROM daily_case_counts
    UNION ALL BY NAME SELECT municipality, cases AS in_panel FROM panel_cases
    UNION ALL BY NAME SELECT municipality, lost_cases FROM weather_date_gaps
    UNION ALL BY NAME SELECT municipality, true AS listed FROM winning_indicators
)
GROUP BY municipality
