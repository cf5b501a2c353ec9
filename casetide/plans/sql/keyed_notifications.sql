-- Every archived notification with its municipality and day, null where unusable.
SELECT *,
    nullif(regexp_replace(trim(id_municip, ' '), '\.0$', ''), '') AS municipality,
    CASE WHEN regexp_full_match(dt_notific, ' *[0-9]{8} *') AND trim(dt_notific, ' ') >= '0001'
        THEN try_strptime(trim(dt_notific, ' '), '%Y%m%d')::DATE END AS day
FROM notifications
