SELECT g.municipality, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS missing_days,
    coalesce(sum(cases), 0)::BIGINT AS lost_cases
FROM (
    SELECT municipality, day + 1 AS gap_start,
        lead(day) OVER (PARTITION BY municipality ORDER BY day) - 1 AS gap_end
    FROM clean_weather_readings
    QUALIFY gap_end >= gap_start
) g
LEFT JOIN daily_case_counts c
    ON c.municipality = g.municipality AND c.day BETWEEN gap_start AND gap_end
GROUP BY ALL
