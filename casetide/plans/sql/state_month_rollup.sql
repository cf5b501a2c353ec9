SELECT ['state_month', 'state', 'month', 'total'][grouping(uf, month) + 1] AS level, uf, month,
    sum(cases)::BIGINT AS cases, count(DISTINCT municipality) AS municipalities
FROM (
    SELECT municipality, cases, coalesce(uf, 'unknown') AS uf,
        date_trunc('month', day)::DATE AS month
    FROM daily_case_counts
    LEFT JOIN winning_indicators USING (municipality)
)
GROUP BY CUBE (uf, month)
HAVING count(*) > 0
