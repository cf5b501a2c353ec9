-- The non-empty records of each export, numbered from 1, with their fields unquoted.
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY place) AS record_no,
    [
        if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS cells
FROM (
    SELECT file_name, generate_subscripts(records, 1) AS place,
        regexp_replace(unnest(records), '\r?\n$', '') AS record
    FROM (
        SELECT file_name,
            regexp_extract_all(
                regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+\n?'
            ) AS records
        FROM notification_files
    )
)
WHERE record <> ''
