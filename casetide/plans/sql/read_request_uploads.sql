SELECT request_id, day,
    (row_number() OVER (PARTITION BY request_id ORDER BY day DESC))::INT AS recency,
    rain_mm, temp_c, humidity_pct, wind_ms
FROM upload_readings
JOIN upload_verdicts USING (request_id)
WHERE sound
