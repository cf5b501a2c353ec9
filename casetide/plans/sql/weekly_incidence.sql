SELECT w.municipality, w.week_start, w.cases, coalesce(p.cases, 0) AS previous_cases,
    (sum(w.cases) OVER (
        PARTITION BY w.municipality, year(w.week_start) ORDER BY w.week_start
    ))::BIGINT AS year_to_date,
    100000 * w.cases / w.population AS incidence
FROM weekly_cases w
LEFT JOIN weekly_cases p ON p.municipality = w.municipality AND p.week_start = w.week_start - 7
