SELECT *,
    lead(cases, 1) OVER series AS cases_lead_1,
    lead(cases, 2) OVER series AS cases_lead_2,
    lead(cases, 3) OVER series AS cases_lead_3,
    lead(cases, 4) OVER series AS cases_lead_4,
    lead(cases, 5) OVER series AS cases_lead_5,
    lead(cases, 6) OVER series AS cases_lead_6,
    lead(cases, 7) OVER series AS cases_lead_7,
    lead(day, 7) OVER series AS last_label_day,
    coalesce(last_label_day = day + 7, false) AS contiguous
FROM panel_cases
WINDOW series AS (PARTITION BY municipality ORDER BY day)
