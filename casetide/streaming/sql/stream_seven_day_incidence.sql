SELECT municipality, last_day, sum(cases)::BIGINT AS cases,
    100000 * sum(cases) / max(population) FILTER (population > 0) AS incidence
FROM (SELECT *, day + unnest(range(7))::INT AS last_day FROM daily_case_counts)
LEFT JOIN winning_indicators USING (municipality)
WHERE municipality IS NOT NULL
GROUP BY municipality, last_day
