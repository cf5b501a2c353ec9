WITH ranked AS (
    SELECT week_start,
        (row_number() OVER (
            PARTITION BY week_start
            ORDER BY (cases::HUGEINT << 80) // population DESC, cases DESC, municipality
        ))::INT AS rank,
        municipality, cases, 100000 * cases / population AS incidence
    FROM weekly_cases
    WHERE population IS NOT NULL
)
SELECT w.*, p.rank AS previous_rank
FROM ranked w
LEFT JOIN ranked p ON p.municipality = w.municipality AND p.week_start = w.week_start - 7
WHERE w.rank <= 10
