WITH delivered AS (
    SELECT * FROM stream_weather_file_upserts SEMI JOIN read_weather_files USING (municipality, day)
)
SELECT municipality, day, d.rain_mm, d.temp_c, d.humidity_pct, d.wind_ms,
    CASE WHEN s.day IS NULL THEN 'inserted'
        WHEN d.rain_mm IS DISTINCT FROM s.rain_mm OR d.temp_c IS DISTINCT FROM s.temp_c
            OR d.humidity_pct IS DISTINCT FROM s.humidity_pct
            OR d.wind_ms IS DISTINCT FROM s.wind_ms THEN 'updated'
        ELSE 'confirmed' END AS action
FROM delivered d
LEFT JOIN clean_weather_readings s USING (municipality, day)
UNION ALL
SELECT *, 'untouched' FROM clean_weather_readings ANTI JOIN delivered USING (municipality, day)
