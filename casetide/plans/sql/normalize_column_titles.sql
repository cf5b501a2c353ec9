SELECT *,
    CASE WHEN name = '' THEN 'empty'
        WHEN count(*) OVER (PARTITION BY file_name, lower(name)) > 1 THEN 'collision' END AS problem
FROM (
    SELECT *,
        regexp_replace(
            regexp_replace(
                trim(regexp_replace(title, '[\pZ\t-\r\x{85}]', ' ', 'g'), ' '),
                '[^\pL\pN_ ]', '', 'g'
            ),
            ' +', '_', 'g'
        ) AS name
    FROM (
        SELECT file_name, generate_subscripts(cells, 1)::INT AS position, unnest(cells) AS title
        FROM station_file_lines
        WHERE line_no = 1
    )
)
