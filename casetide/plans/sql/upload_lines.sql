-- The non-empty lines of each request's upload, numbered from 1, beside its cleaned column names.
SELECT request_id, generate_subscripts(lines, 1) AS line_no,
    string_split(unnest(lines), ';') AS cells,
    [
        lower(regexp_replace(
            regexp_replace(
                trim(regexp_replace(title, '[\pZ\t-\r\x{85}]', ' ', 'g'), ' '),
                '[^\pL\pN_ ]', '', 'g'
            ),
            ' +', '_', 'g'
        ))
        FOR title IN string_split(lines[1], ';')
    ] AS names
FROM (
    SELECT request_id,
        [
            line
            FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n')
            IF line <> ''
        ] AS lines
    FROM (SELECT DISTINCT * FROM forecast_requests)
    WHERE csv_name <> ''
)
