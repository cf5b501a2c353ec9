-- For each reading, measure and window: its own mean, and the known means after and before it.
SELECT *,
    last_value(own IGNORE NULLS) OVER (
        PARTITION BY municipality, measure, window_rows ORDER BY day DESC
    ) AS later,
    last_value(own IGNORE NULLS) OVER (
        PARTITION BY municipality, measure, window_rows ORDER BY day
    ) AS earlier
FROM (
    SELECT *,
        avg(value) OVER (
            PARTITION BY municipality, measure, window_rows ORDER BY day
            ROWS BETWEEN window_rows PRECEDING AND 1 PRECEDING
        ) AS own
    FROM (SELECT *, unnest([7, 10]) AS window_rows FROM measured_values)
)
