-- The clean readings with one row per measure.
SELECT municipality, day,
    unnest(['rain_mm', 'temp_c', 'humidity_pct', 'wind_ms']) AS measure,
    unnest([rain_mm, temp_c, humidity_pct, wind_ms]) AS value
FROM clean_weather_readings
