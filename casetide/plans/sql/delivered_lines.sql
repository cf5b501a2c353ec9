-- The data lines of usable weather files: their day, values by measure, and whether they are valid.
SELECT file_name, received_at, line_no, regexp_extract(file_name, '^[^.-]*') AS municipality,
    max(try_cast(text AS DATE)) FILTER (
        is_date AND regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
    ) AS day,
    map_from_entries(list((name, value)) FILTER (NOT is_date)) AS measured,
    day IS NOT NULL AND bool_and(
        aligned AND (
            is_date OR value IS NOT NULL
            OR text IN ('', 'null', 'na', 'n/a', 'nan', 'inf', '-inf')
        )
    ) AS valid
FROM (
    SELECT *, name = 'data_medicao' AS is_date,
        CASE WHEN regexp_full_match(text, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[-+]?[0-9]+)?')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS value
    FROM (
        SELECT file_name, received_at, line_no, len(cells) = len(names) AS aligned,
            unnest(names) AS name,
            lower(replace(trim(unnest(cells[:len(names)]), ' '), ',', '.')) AS text
        FROM station_file_lines
        JOIN station_file_headers USING (file_name)
        WHERE line_no > 1 AND fault IS NULL
    )
)
GROUP BY file_name, received_at, line_no
