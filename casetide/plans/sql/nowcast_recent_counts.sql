WITH timely AS (
    SELECT municipality, day, delay,
        ((SELECT max(received_at)::DATE FROM notifications) - day)::INT AS age_days
    FROM dated_notifications
    WHERE delay BETWEEN 0 AND 28
)
SELECT *, reported / nullif(completeness, 0) AS nowcast
FROM (
    SELECT *,
        (SELECT avg((m.delay <= r.age_days)::INT) FROM timely m WHERE m.age_days >= 28)
            AS completeness
    FROM (
        SELECT municipality, day, age_days, count(*) AS reported
        FROM timely
        WHERE age_days < 28 AND municipality IS NOT NULL
        GROUP BY ALL
    ) r
)
