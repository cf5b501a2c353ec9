SELECT municipality, day, coalesce(COLUMNS(* EXCLUDE (municipality, day)), 0)
FROM (
    SELECT *
    FROM weather_trailing_means
    LEFT JOIN daily_case_counts USING (municipality, day)
    LEFT JOIN load_indicators USING (municipality)
)
