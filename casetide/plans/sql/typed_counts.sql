-- The seven counts typed into each request, with the fault of each, if any.
SELECT *,
    CASE WHEN regexp_full_match(text, ' *[-+]?[0-9]{1,18} *') THEN try_cast(text AS BIGINT)
        END AS typed_cases,
    CASE WHEN coalesce(text, '') = '' THEN 'missing_count_d' || days_back
        WHEN coalesce(typed_cases, -1) < 0 THEN 'invalid_count_d' || days_back END AS fault
FROM (
    SELECT request_id, submitted_at, unnest([1, 2, 3, 4, 5, 6, 7]) AS days_back,
        unnest([cases_d1, cases_d2, cases_d3, cases_d4, cases_d5, cases_d6, cases_d7]) AS text
    FROM (SELECT DISTINCT * FROM forecast_requests)
)
