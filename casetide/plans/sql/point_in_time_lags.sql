SELECT r.municipality, r.day,
    count(n.day) FILTER (back = 2) AS cases_lag_2,
    count(n.day) FILTER (back = 4) AS cases_lag_4,
    count(n.day) FILTER (back = 7) AS cases_lag_7,
    count(n.day) FILTER (back = 2 AND received_at::DATE <= r.day) AS known_lag_2,
    count(n.day) FILTER (back = 4 AND received_at::DATE <= r.day) AS known_lag_4,
    count(n.day) FILTER (back = 7 AND received_at::DATE <= r.day) AS known_lag_7
FROM (
    SELECT municipality, day, back, lag(day, back) OVER series AS lagged_day
    FROM (SELECT municipality, day, unnest([2, 4, 7]) AS back FROM clean_weather_readings)
    WINDOW series AS (PARTITION BY municipality, back ORDER BY day)
    QUALIFY row_number() OVER series > 7 AND lead(day) OVER series IS NOT NULL
) r
LEFT JOIN dated_notifications n ON n.municipality = r.municipality AND n.day = r.lagged_day
GROUP BY r.municipality, r.day
