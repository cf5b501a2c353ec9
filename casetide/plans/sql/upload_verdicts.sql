-- One row per upload that is not missing: whether it is sound, its length and its columns.
SELECT request_id, names, count(valid) AS data_lines,
    list_contains(names, 'data_medicao') AND NOT list_contains(names, '')
        AND list_unique(names) = len(names)
        AND count(DISTINCT day) FILTER (valid) = count(valid) AS sound
FROM upload_lines
LEFT JOIN upload_readings USING (request_id)
WHERE line_no = 1
GROUP BY request_id, names
