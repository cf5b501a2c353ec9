SELECT file_name, count(*) AS total_rows, count(*) - count(day) AS undated,
    count(*) FILTER (day > received_at::DATE) AS future_dated,
    count(*) - count(n.municipality) AS no_code,
    count(*) FILTER (trim(id_municip, ' ') LIKE '%.0') AS float_code,
    count(*) FILTER (NOT regexp_full_match(n.municipality, '[0-9]{6}')) AS odd_code,
    count(*) FILTER (regexp_full_match(n.municipality, '[0-9]{6}') AND i.municipality IS NULL)
        AS unlisted_code,
    count(*) - count(DISTINCT n) AS repeats
FROM keyed_notifications n
LEFT JOIN winning_indicators i ON i.municipality = n.municipality
GROUP BY file_name
