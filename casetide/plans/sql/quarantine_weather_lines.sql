SELECT l.file_name, l.line_no, l.municipality,
    CASE WHEN l.day IS NULL THEN 'bad_date' WHEN NOT l.valid THEN 'bad_measure'
        ELSE 'superseded' END AS reason,
    if(l.day IS NULL, 'data_medicao', l.junk_column) AS bad_column,
    if(l.day IS NULL, l.data_medicao, l.junk_cell) AS bad_value,
    w.file_name AS winner_file,
    w.line_no AS winner_line,
    CASE WHEN l.valid THEN l.rain_mm IS DISTINCT FROM w.rain_mm
        OR l.temp_c IS DISTINCT FROM w.temp_c
        OR l.humidity_pct IS DISTINCT FROM w.humidity_pct
        OR l.wind_ms IS DISTINCT FROM w.wind_ms END AS conflicting
FROM archived_lines l
LEFT JOIN (SELECT * FROM archived_lines WHERE standing = 1) w USING (municipality, day, valid)
WHERE l.standing IS DISTINCT FROM 1
