-- One row per measure cell of the archive: its value, and whether it is junk.
SELECT file_name, line_no, measure, place, cell,
    CASE WHEN regexp_full_match(text, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[-+]?[0-9]+)?')
        AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS value,
    value IS NULL AND text NOT IN ('', 'null', 'na', 'n/a', 'nan', 'inf', '-inf') AS junk
FROM (
    SELECT *, lower(replace(trim(coalesce(cell, ''), ' '), ',', '.')) AS text
    FROM (
        SELECT file_name, line_no,
            unnest(['rain_mm', 'temp_c', 'humidity_pct', 'wind_ms']) AS measure,
            unnest([1, 2, 3, 4]) AS place,
            unnest([rain_mm, temp_c, humidity_pct, wind_ms]) AS cell
        FROM weather_readings
    )
)
