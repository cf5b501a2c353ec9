WITH states AS (
    SELECT uf, day, count(*) AS stations, median(rain_mm) AS rain, median(temp_c) AS temp,
        median(humidity_pct) AS humidity, median(wind_ms) AS wind
    FROM clean_weather_readings JOIN winning_indicators USING (municipality)
    GROUP BY ALL
)
SELECT municipality, day, uf, stations, own.day IS NOT NULL AS has_reading,
    coalesce(own.rain_mm, rain) AS rain_mm, coalesce(own.temp_c, temp) AS temp_c,
    coalesce(own.humidity_pct, humidity) AS humidity_pct, coalesce(own.wind_ms, wind) AS wind_ms,
    (list_count([rain, temp, humidity, wind])
        - list_count([own.rain_mm, own.temp_c, own.humidity_pct, own.wind_ms]))::INT AS imputed,
    coalesce(cases, 0) AS cases
FROM winning_indicators
JOIN states USING (uf)
LEFT JOIN clean_weather_readings own USING (municipality, day)
LEFT JOIN daily_case_counts USING (municipality, day)
