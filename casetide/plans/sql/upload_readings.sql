-- The data lines of all uploads, typed, and whether each is valid.
SELECT request_id,
    max(try_cast(text AS DATE)) FILTER (
        name = 'data_medicao' AND regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND text >= '0001'
    ) AS day,
    max(value) FILTER (name = 'rain_mm') AS rain_mm,
    max(value) FILTER (name = 'temp_c') AS temp_c,
    max(value) FILTER (name = 'humidity_pct') AS humidity_pct,
    max(value) FILTER (name = 'wind_ms') AS wind_ms,
    day IS NOT NULL AND bool_and(
        aligned AND (
            name = 'data_medicao' OR value IS NOT NULL
            OR text IN ('', 'null', 'na', 'n/a', 'nan', 'inf', '-inf')
        )
    ) AS valid
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(text, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[-+]?[0-9]+)?')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS value
    FROM (
        SELECT request_id, line_no, len(cells) = len(names) AS aligned, unnest(names) AS name,
            lower(replace(trim(unnest(cells), ' '), ',', '.')) AS text
        FROM upload_lines
        WHERE line_no > 1
    )
)
GROUP BY request_id, line_no
