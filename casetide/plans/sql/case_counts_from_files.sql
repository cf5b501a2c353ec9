SELECT municipality, day, count(*) AS cases
FROM delivered_notifications
WHERE day IS NOT NULL
GROUP BY ALL
