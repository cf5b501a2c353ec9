WITH alerts AS (
    SELECT municipality, day + age AS alert_day
    FROM (SELECT *, unnest(range(35))::INT AS age FROM counts_of_all_years)
    GROUP BY ALL
    HAVING sum(if(age < 7, cases, 0)) >= 10 AND sum(if(age < 7, 2 * cases, -cases)) > 0
), epidemics AS (
    SELECT municipality, min(week_start) AS start_day, max(week_start) + 6 AS end_day,
        sum(cases)::BIGINT AS cases, sum(cases - median) AS excess_cases,
        first(week_start ORDER BY cases DESC, week_start) AS peak_week
    FROM (
        SELECT *, week_start
            - 7 * (row_number() OVER (PARTITION BY municipality ORDER BY week_start))::INT AS run
        FROM endemic_channel
        WHERE zone = 'epidemic'
    )
    GROUP BY municipality, run
    HAVING count(*) >= 3
)
SELECT *, (start_day - first_alert)::INT AS lead_days,
    CASE WHEN lead_days > 0 THEN 'early' WHEN lead_days <= 0 THEN 'late' ELSE 'missed' END
        AS outcome
FROM (
    SELECT e.*, min(alert_day) AS first_alert
    FROM epidemics e
    LEFT JOIN alerts a
        ON a.municipality = e.municipality AND alert_day BETWEEN start_day - 28 AND end_day
    GROUP BY ALL
)
