SELECT *,
    (sum(cases) OVER (PARTITION BY week_start ORDER BY delay_days))::BIGINT AS cumulative_cases,
    cumulative_cases / sum(cases) OVER (PARTITION BY week_start) AS share_known
FROM (
    SELECT date_trunc('week', day)::DATE AS week_start, delay::INT AS delay_days, count(*) AS cases
    FROM dated_notifications
    WHERE delay >= 0
    GROUP BY ALL
)
