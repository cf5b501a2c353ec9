SELECT source, file_name, coalesce(fault, if(records IS NULL, 'header_only', 'ok')) AS status,
    if(fault IS NULL, coalesce(records, 0), NULL) AS records,
    if(fault IS NULL, coalesce(bad, 0), NULL) AS bad_records
FROM (
    SELECT 'notifications' AS source, file_name, records, bad,
        CASE WHEN cells IS NULL THEN 'empty'
            WHEN NOT list_has_all(cells, ['DT_NOTIFIC', 'ID_MUNICIP']) THEN 'missing_column'
            END AS fault
    FROM notification_files
    LEFT JOIN (SELECT * FROM export_records WHERE record_no = 1) USING (file_name)
    LEFT JOIN (
        SELECT file_name, count(*) AS records, count(*) - count(day) AS bad
        FROM delivered_notifications
        GROUP BY ALL
    ) USING (file_name)
    UNION ALL
    SELECT 'weather', file_name, records, bad, if(names IS NULL, 'empty', fault)
    FROM weather_files
    LEFT JOIN station_file_headers USING (file_name)
    LEFT JOIN (
        SELECT file_name, count(*) AS records, count(*) FILTER (NOT valid) AS bad
        FROM delivered_lines
        GROUP BY ALL
    ) USING (file_name)
)
