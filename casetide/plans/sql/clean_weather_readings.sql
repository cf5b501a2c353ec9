SELECT municipality, day, rain_mm, temp_c, humidity_pct, wind_ms
FROM archived_lines
WHERE standing = 1
