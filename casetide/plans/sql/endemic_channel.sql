WITH weekly AS (
    SELECT municipality, date_trunc('week', day)::DATE AS week_start, sum(cases)::BIGINT AS cases
    FROM counts_of_all_years
    GROUP BY ALL
), reported AS (
    SELECT municipality, week_start, iso_year, week(week_start) AS number,
        count(*) OVER (PARTITION BY municipality, iso_year) AS weeks, coalesce(cases, 0) AS cases
    FROM (
        SELECT municipality, iso_year, monday + 7 * unnest(range(-53, 54))::INT AS week_start
        FROM (
            SELECT municipality, isoyear(week_start) AS iso_year, min(week_start) AS monday
            FROM weekly
            GROUP BY ALL
        )
    ) LEFT JOIN weekly USING (municipality, week_start)
    WHERE isoyear(week_start) = iso_year
)
SELECT *,
    CASE WHEN cases > q3 THEN 'epidemic' WHEN cases > median THEN 'alert'
        WHEN cases >= q1 THEN 'safe' ELSE 'low' END AS zone
FROM (
    SELECT own.municipality, own.week_start, own.cases, count(*)::INT AS years,
        quantile_cont(past.cases, 0.25) AS q1, quantile_cont(past.cases, 0.5) AS median,
        quantile_cont(past.cases, 0.75) AS q3
    FROM reported own
    JOIN reported past ON past.municipality = own.municipality
        AND own.iso_year - past.iso_year BETWEEN 1 AND 5
        AND past.number = least(own.number, past.weeks)
    GROUP BY ALL
)
WHERE years >= 3 AND (week_start > (SELECT max(received_at) FROM notifications)) IS NOT TRUE
