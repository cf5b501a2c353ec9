-- The non-empty lines of each weather file, numbered from 1 and split into cells.
SELECT file_name, received_at, string_split(line, ';') AS cells,
    row_number() OVER (PARTITION BY file_name ORDER BY place) AS line_no
FROM (
    SELECT file_name, received_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM weather_files
    )
)
WHERE line <> ''
