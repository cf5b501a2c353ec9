SELECT municipality, day,
    measured['rain_mm'] AS rain_mm, measured['temp_c'] AS temp_c,
    measured['humidity_pct'] AS humidity_pct, measured['wind_ms'] AS wind_ms,
    file_name, received_at, versions
FROM delivered_winners
