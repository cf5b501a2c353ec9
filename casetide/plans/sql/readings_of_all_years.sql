-- The archive's readings, and those of the closed years for the days that it lacks.
WITH cells AS (
    SELECT *, list_transform([rain_mm, temp_c, humidity_pct, wind_ms],
        lambda cell: lower(replace(trim(coalesce(cell, ''), ' '), ',', '.'))) AS texts
    FROM weather_history
), typed AS (
    SELECT *, regexp_extract(file_name, '^[^.-]*') AS municipality,
        CASE WHEN regexp_full_match(data_medicao, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
            AND trim(data_medicao, ' ') >= '0001'
            THEN try_cast(trim(data_medicao, ' ') AS DATE) END AS day,
        list_transform(texts, lambda text:
            CASE WHEN regexp_full_match(text, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[-+]?[0-9]+)?')
                AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END) AS numbers,
        list_filter(texts, lambda text: text IN ('', 'null', 'na', 'n/a', 'nan', 'inf', '-inf'))
            AS missing
    FROM cells
)
SELECT municipality, day, numbers[1] AS rain_mm, numbers[2] AS temp_c,
    numbers[3] AS humidity_pct, numbers[4] AS wind_ms
FROM typed ANTI JOIN clean_weather_readings USING (municipality, day)
WHERE day IS NOT NULL AND list_count(numbers) + len(missing) = 4
QUALIFY row_number() OVER (
    PARTITION BY municipality, day ORDER BY received_at DESC, file_name DESC, line_no DESC
) = 1
UNION ALL SELECT * FROM clean_weather_readings
