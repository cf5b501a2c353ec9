SELECT file_name, municipality, day, count(*) AS cases,
    count(*) OVER (PARTITION BY municipality, day) AS files,
    (sum(count(*)) OVER (PARTITION BY municipality, day))::BIGINT AS total_cases
FROM dated_notifications
GROUP BY file_name, municipality, day
