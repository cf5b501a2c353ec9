WITH own AS (
    SELECT municipality, day,
        avg(rain_mm) OVER rows_7 AS rain_mm_media_movel_7d,
        avg(rain_mm) OVER rows_10 AS rain_mm_media_movel_10d,
        avg(temp_c) OVER rows_7 AS temp_c_media_movel_7d,
        avg(temp_c) OVER rows_10 AS temp_c_media_movel_10d,
        avg(humidity_pct) OVER rows_7 AS humidity_pct_media_movel_7d,
        avg(humidity_pct) OVER rows_10 AS humidity_pct_media_movel_10d,
        avg(wind_ms) OVER rows_7 AS wind_ms_media_movel_7d,
        avg(wind_ms) OVER rows_10 AS wind_ms_media_movel_10d
    FROM upsert_weather_readings
    WINDOW series AS (PARTITION BY municipality ORDER BY day),
        rows_7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
        rows_10 AS (series ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
), filled_backward AS (
    SELECT municipality, day,
        last_value(COLUMNS('media') IGNORE NULLS) OVER (PARTITION BY municipality ORDER BY day DESC)
    FROM own
), filled AS (
    SELECT municipality, day,
        last_value(COLUMNS('media') IGNORE NULLS) OVER (PARTITION BY municipality ORDER BY day)
    FROM filled_backward
)
SELECT municipality, day, coalesce(COLUMNS(* EXCLUDE (municipality, day, inserted)), 0), inserted
FROM (
    SELECT filled.*, cases, i.* EXCLUDE (municipality), r.action = 'inserted' AS inserted
    FROM filled
    JOIN upsert_weather_readings r USING (municipality, day)
    LEFT JOIN merge_late_case_counts USING (municipality, day)
    LEFT JOIN load_indicators i USING (municipality)
)
