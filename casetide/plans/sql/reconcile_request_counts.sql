SELECT t.request_id, days_back, v.municipality, u.day, typed_cases,
    count(received_at) AS recorded_cases,
    count(*) FILTER (received_at <= submitted_at) AS known_cases,
    typed_cases - known_cases AS difference
FROM typed_counts t
JOIN validate_requests v ON v.request_id = t.request_id AND reject_reason IS NULL
JOIN read_request_uploads u ON u.request_id = t.request_id AND recency = days_back
LEFT JOIN dated_notifications n ON n.municipality = v.municipality AND n.day = u.day
GROUP BY t.request_id, days_back, v.municipality, u.day, typed_cases
