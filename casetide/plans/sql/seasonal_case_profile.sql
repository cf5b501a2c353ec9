SELECT *,
    mean_cases / nullif(sum(cases) OVER whole / sum(days) OVER whole, 0) AS seasonal_index,
    row_number() OVER (whole ORDER BY mean_cases DESC, mes) = 1 AS is_peak
FROM (
    SELECT municipality, month(day)::INT AS mes, count(*) AS days, sum(cases)::BIGINT AS cases,
        sum(cases) / count(*) AS mean_cases
    FROM panel_cases
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY municipality)
