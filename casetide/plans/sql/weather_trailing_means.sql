SELECT municipality, day,
    max(mean) FILTER (measure = 'rain_mm' AND size = 7) AS rain_mm_media_movel_7d,
    max(mean) FILTER (measure = 'rain_mm' AND size = 10) AS rain_mm_media_movel_10d,
    max(mean) FILTER (measure = 'temp_c' AND size = 7) AS temp_c_media_movel_7d,
    max(mean) FILTER (measure = 'temp_c' AND size = 10) AS temp_c_media_movel_10d,
    max(mean) FILTER (measure = 'humidity_pct' AND size = 7) AS humidity_pct_media_movel_7d,
    max(mean) FILTER (measure = 'humidity_pct' AND size = 10) AS humidity_pct_media_movel_10d,
    max(mean) FILTER (measure = 'wind_ms' AND size = 7) AS wind_ms_media_movel_7d,
    max(mean) FILTER (measure = 'wind_ms' AND size = 10) AS wind_ms_media_movel_10d
FROM (SELECT *, window_rows AS size, coalesce(own, later, earlier) AS mean FROM mean_sources)
GROUP BY ALL
