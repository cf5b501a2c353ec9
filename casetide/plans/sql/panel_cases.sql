-- The count of every day that has a weather reading.
SELECT municipality, day, coalesce(cases, 0) AS cases
FROM clean_weather_readings
LEFT JOIN daily_case_counts USING (municipality, day)
