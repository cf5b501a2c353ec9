SELECT municipality, max(day) + 1 AS anchor_day, min(day) AS oldest_day, count(*)::INT AS days_used,
    avg(rain_mm) FILTER (recency <= 7) AS rain_mm_media_movel_7d,
    avg(rain_mm) FILTER (recency <= 10) AS rain_mm_media_movel_10d,
    avg(temp_c) FILTER (recency <= 7) AS temp_c_media_movel_7d,
    avg(temp_c) FILTER (recency <= 10) AS temp_c_media_movel_10d,
    avg(humidity_pct) FILTER (recency <= 7) AS humidity_pct_media_movel_7d,
    avg(humidity_pct) FILTER (recency <= 10) AS humidity_pct_media_movel_10d,
    avg(wind_ms) FILTER (recency <= 7) AS wind_ms_media_movel_7d,
    avg(wind_ms) FILTER (recency <= 10) AS wind_ms_media_movel_10d
FROM (
    SELECT *, row_number() OVER (PARTITION BY municipality ORDER BY day DESC) AS recency
    FROM clean_weather_readings
)
WHERE recency <= 10
GROUP BY municipality
