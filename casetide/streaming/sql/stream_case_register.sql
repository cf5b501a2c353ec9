SELECT notification_no, municipality, day, classification,
    min(received_at) OVER one_case AS first_received_at,
    max(received_at) OVER one_case AS last_received_at,
    count(*) OVER one_case AS rows_received
FROM dated_notifications
WINDOW one_case AS (PARTITION BY notification_no)
QUALIFY row_number() OVER (
    PARTITION BY notification_no
    ORDER BY received_at DESC, day DESC,
        municipality DESC NULLS LAST, classification DESC NULLS LAST
) = 1
