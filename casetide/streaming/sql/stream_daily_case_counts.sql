SELECT municipality, day, count(*) AS cases, count(*) FILTER (delay > 7) AS late_cases,
    max(received_at) AS last_received_at
FROM dated_notifications
GROUP BY ALL
