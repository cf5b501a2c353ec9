SELECT municipality, day, count(*) AS cases
FROM dated_notifications
GROUP BY ALL
