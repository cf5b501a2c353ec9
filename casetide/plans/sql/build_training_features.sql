SELECT * EXCLUDE (cases),
    lag(cases, 2) OVER series AS cases_lag_2,
    lag(cases, 4) OVER series AS cases_lag_4,
    lag(cases, 7) OVER series AS cases_lag_7,
    month(day)::INT AS mes,
    (isodow(day) - 1)::INT AS dia_da_semana,
    sin(2 * pi() * month(day) / 12) AS sin_mes,
    cos(2 * pi() * month(day) / 12) AS cos_mes,
    lead(cases) OVER series AS cases_lead_1
FROM build_panel
WINDOW series AS (PARTITION BY municipality ORDER BY day)
QUALIFY cases_lag_7 IS NOT NULL AND cases_lead_1 IS NOT NULL
