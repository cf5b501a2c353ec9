SELECT municipality, measure, lag_days, count(x) AS pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (
    SELECT v.municipality, measure, lag_days,
        if(cases IS NULL, NULL, value) AS x, if(value IS NULL, NULL, cases) AS y
    FROM (SELECT *, unnest(range(0, 57, 7))::INT AS lag_days FROM measured_values) v
    LEFT JOIN panel_cases c ON c.municipality = v.municipality AND c.day = v.day + lag_days
)
GROUP BY municipality, measure, lag_days
