-- Every archived weather line, typed, with its place among the valid lines of its day.
SELECT *,
    CASE WHEN valid THEN row_number() OVER (
        PARTITION BY municipality, day, valid
        ORDER BY received_at DESC, file_name DESC, line_no DESC
    ) END AS standing
FROM (
    SELECT file_name, line_no, received_at, data_medicao, c.* EXCLUDE (file_name, line_no),
        regexp_extract(file_name, '^[^.-]*') AS municipality,
        CASE WHEN regexp_full_match(data_medicao, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
            AND trim(data_medicao, ' ') >= '0001'
            THEN try_cast(trim(data_medicao, ' ') AS DATE) END AS day,
        day IS NOT NULL AND junk_column IS NULL AS valid
    FROM weather_readings
    JOIN (
        SELECT file_name, line_no,
            max(value) FILTER (measure = 'rain_mm') AS rain_mm,
            max(value) FILTER (measure = 'temp_c') AS temp_c,
            max(value) FILTER (measure = 'humidity_pct') AS humidity_pct,
            max(value) FILTER (measure = 'wind_ms') AS wind_ms,
            arg_min(measure, place) FILTER (junk) AS junk_column,
            arg_min(cell, place) FILTER (junk) AS junk_cell
        FROM archived_cells
        GROUP BY ALL
    ) c USING (file_name, line_no)
)
