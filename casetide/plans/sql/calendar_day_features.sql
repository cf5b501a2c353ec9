SELECT r.municipality, r.day,
    avg(rain_mm) OVER days_7 AS rain_mm_mean_7d,
    avg(rain_mm) OVER days_10 AS rain_mm_mean_10d,
    avg(temp_c) OVER days_7 AS temp_c_mean_7d,
    avg(temp_c) OVER days_10 AS temp_c_mean_10d,
    avg(humidity_pct) OVER days_7 AS humidity_pct_mean_7d,
    avg(humidity_pct) OVER days_10 AS humidity_pct_mean_10d,
    avg(wind_ms) OVER days_7 AS wind_ms_mean_7d,
    avg(wind_ms) OVER days_10 AS wind_ms_mean_10d,
    coalesce(c2.cases, 0) AS cases_lag_2,
    coalesce(c4.cases, 0) AS cases_lag_4,
    coalesce(c7.cases, 0) AS cases_lag_7,
    coalesce(c1.cases, 0) AS cases_lead_1
FROM clean_weather_readings r
LEFT JOIN daily_case_counts c2 ON c2.municipality = r.municipality AND c2.day = r.day - 2
LEFT JOIN daily_case_counts c4 ON c4.municipality = r.municipality AND c4.day = r.day - 4
LEFT JOIN daily_case_counts c7 ON c7.municipality = r.municipality AND c7.day = r.day - 7
LEFT JOIN daily_case_counts c1 ON c1.municipality = r.municipality AND c1.day = r.day + 1
WINDOW days_7 AS (
    PARTITION BY r.municipality ORDER BY r.day
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
), days_10 AS (
    PARTITION BY r.municipality ORDER BY r.day
    RANGE BETWEEN INTERVAL 10 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
