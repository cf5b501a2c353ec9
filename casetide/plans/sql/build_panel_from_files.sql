SELECT municipality, day, coalesce(COLUMNS(* EXCLUDE (municipality, day)), 0)
FROM (
    SELECT *
    FROM (
        SELECT municipality, day,
            max(mean_7d) FILTER (measure = 'rain_mm') AS rain_mm_media_movel_7d,
            max(mean_10d) FILTER (measure = 'rain_mm') AS rain_mm_media_movel_10d,
            max(mean_7d) FILTER (measure = 'temp_c') AS temp_c_media_movel_7d,
            max(mean_10d) FILTER (measure = 'temp_c') AS temp_c_media_movel_10d,
            max(mean_7d) FILTER (measure = 'humidity_pct') AS humidity_pct_media_movel_7d,
            max(mean_10d) FILTER (measure = 'humidity_pct') AS humidity_pct_media_movel_10d,
            max(mean_7d) FILTER (measure = 'wind_ms') AS wind_ms_media_movel_7d,
            max(mean_10d) FILTER (measure = 'wind_ms') AS wind_ms_media_movel_10d
        FROM weather_means_from_files
        GROUP BY ALL
    )
    LEFT JOIN case_counts_from_files USING (municipality, day)
    LEFT JOIN load_indicators USING (municipality)
)
