WITH alerts AS (
    SELECT municipality, day + age AS alert_day,
        sum(if(age < 7, cases, 0))::BIGINT AS recent, sum(if(age < 7, 0, cases)) AS baseline
    FROM (SELECT *, unnest(range(35))::INT AS age FROM daily_case_counts)
    WHERE municipality IS NOT NULL
    GROUP BY municipality, alert_day
    HAVING recent >= 10 AND 2 * recent > baseline
)
SELECT municipality, min(alert_day) AS start_day, max(alert_day) AS end_day, count(*)::INT AS days,
    first(alert_day ORDER BY recent DESC, alert_day) AS peak_day, max(recent) AS peak_cases
FROM (
    SELECT *,
        alert_day - (row_number() OVER (PARTITION BY municipality ORDER BY alert_day))::INT AS run
    FROM alerts
)
GROUP BY municipality, run
