-- Cases per named municipality and day, in the archive and the closed years together.
SELECT municipality, day, count(*) AS cases
FROM (
    SELECT nullif(regexp_replace(trim(id_municip, ' '), '\.0$', ''), '') AS municipality,
        CASE WHEN regexp_full_match(dt_notific, ' *[0-9]{8} *') AND trim(dt_notific, ' ') >= '0001'
            THEN try_strptime(trim(dt_notific, ' '), '%Y%m%d')::DATE END AS day
    FROM (
        SELECT id_municip, dt_notific FROM notifications
        UNION ALL SELECT id_municip, dt_notific FROM notification_history
    )
)
WHERE municipality IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
