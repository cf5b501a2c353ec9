SELECT municipality, day, measure,
    coalesce(last_value(own_7 IGNORE NULLS) OVER back, last_value(own_7 IGNORE NULLS) OVER forth)
        AS mean_7d,
    coalesce(last_value(own_10 IGNORE NULLS) OVER back, last_value(own_10 IGNORE NULLS) OVER forth)
        AS mean_10d
FROM (
    SELECT municipality, day, measure,
        avg(value) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS own_7,
        avg(value) OVER (series ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS own_10
    FROM (SELECT DISTINCT municipality, day FROM read_weather_files)
    JOIN (SELECT DISTINCT municipality, measure FROM read_weather_files) USING (municipality)
    LEFT JOIN read_weather_files USING (municipality, day, measure)
    WINDOW series AS (PARTITION BY municipality, measure ORDER BY day)
)
WINDOW back AS (PARTITION BY municipality, measure ORDER BY day DESC),
    forth AS (PARTITION BY municipality, measure ORDER BY day)
