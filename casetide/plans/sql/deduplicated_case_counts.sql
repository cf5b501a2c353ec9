SELECT c.municipality, c.day, cases, count(notification_no) AS distinct_cases
FROM daily_case_counts c
LEFT JOIN stream_case_register r
    ON r.municipality IS NOT DISTINCT FROM c.municipality AND r.day = c.day
GROUP BY ALL
