SELECT municipality, day, sum(stored)::BIGINT AS cases_before, sum(added)::BIGINT AS cases_added,
    cases_before + cases_added AS cases,
    CASE WHEN cases_before = 0 THEN 'inserted' WHEN cases_added = 0 THEN 'unchanged'
        ELSE 'updated' END AS action
FROM (
    SELECT municipality, day, cases AS stored, 0 AS added FROM daily_case_counts
    UNION ALL
    SELECT municipality, day, 0, cases FROM case_counts_from_files
)
GROUP BY municipality, day
