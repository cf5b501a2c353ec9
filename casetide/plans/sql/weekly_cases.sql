-- Cases per municipality and week, with the population where that is positive.
SELECT municipality, date_trunc('week', day)::DATE AS week_start, sum(cases)::BIGINT AS cases,
    max(population) FILTER (population > 0) AS population
FROM daily_case_counts
LEFT JOIN winning_indicators USING (municipality)
WHERE municipality IS NOT NULL
GROUP BY municipality, week_start
