SELECT DISTINCT ON (municipality)
    municipality, last_day, steps, alpha, sqrt(state[2] / steps) AS rmse, state[1] AS forecast
FROM (
    SELECT *,
        list_reduce(
            points, lambda s, p: [s[1] + alpha * (p[1] - s[1]), s[2] + (p[1] - s[1]) ** 2]
        ) AS state
    FROM (
        SELECT *, unnest(range(1, 10)) / 10 AS alpha
        FROM (
            SELECT municipality, max(day) AS last_day, count(*) - 1 AS steps,
                list([cases, 0]::DOUBLE[] ORDER BY day) AS points
            FROM panel_cases
            GROUP BY municipality
            HAVING steps > 0
        )
    )
)
QUALIFY state[2] <= (1 + 1e-9) * min(state[2]) OVER (PARTITION BY municipality)
ORDER BY municipality, alpha
