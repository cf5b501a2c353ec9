-- The data records of usable exports with municipality and day, null where unusable.
SELECT file_name,
    nullif(regexp_replace(code, '\.0$', ''), '') AS municipality,
    CASE WHEN regexp_full_match(notified, '[0-9]{8}') AND notified >= '0001'
        THEN try_strptime(notified, '%Y%m%d')::DATE END AS day
FROM (
    SELECT file_name,
        trim(r.cells[list_position(h.cells, 'DT_NOTIFIC')], ' ') AS notified,
        trim(r.cells[list_position(h.cells, 'ID_MUNICIP')], ' ') AS code
    FROM export_records r
    JOIN export_records h USING (file_name)
    WHERE h.record_no = 1 AND r.record_no > 1
        AND list_has_all(h.cells, ['DT_NOTIFIC', 'ID_MUNICIP'])
)
