WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY municipality ORDER BY day) AS place,
        count(*) OVER (PARTITION BY municipality) AS places
    FROM readings_of_all_years
), runs AS (
    SELECT municipality, measure, min(day) AS first_day, max(day) AS last_day, value,
        count(*) AS readings,
        list_unique(flatten(list(range(place + 1, least(place + 10, places) + 1))))::BIGINT
            AS spoiled_rows
    FROM (
        SELECT *, row_number() OVER (PARTITION BY municipality, measure ORDER BY day)
            - row_number() OVER (PARTITION BY municipality, measure, value ORDER BY day) AS run
        FROM numbered UNPIVOT (value FOR measure IN (rain_mm, temp_c, humidity_pct, wind_ms))
    )
    GROUP BY municipality, measure, value, run
)
SELECT municipality, measure, first_day, last_day,
    CASE WHEN value NOT BETWEEN lowest AND highest THEN 'implausible'
        WHEN readings >= 7 AND (measure <> 'rain_mm' OR value <> 0) THEN 'stuck' END AS fault,
    value, readings, spoiled_rows
FROM runs
JOIN (
    VALUES ('rain_mm', 0, 500), ('temp_c', -30, 50), ('humidity_pct', 0, 100), ('wind_ms', 0, 60)
) limits (measure, lowest, highest) USING (measure)
WHERE fault IS NOT NULL
