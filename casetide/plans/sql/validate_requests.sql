SELECT request_id, (code // 10 - (code % 10 < 0)::INT)::VARCHAR AS municipality,
    CASE WHEN coalesce(ibge_code, '') = '' THEN 'missing_code'
        WHEN code IS NULL THEN 'invalid_code'
        WHEN sound IS NULL THEN 'missing_history'
        WHEN NOT sound THEN 'malformed_history'
        WHEN count_fault IS NOT NULL THEN count_fault
        WHEN data_lines < 7 THEN 'short_history'
        WHEN NOT list_has_all(names, ['rain_mm', 'temp_c', 'humidity_pct', 'wind_ms'])
            THEN 'missing_measure' END AS reject_reason
FROM (
    SELECT DISTINCT request_id, ibge_code,
        CASE WHEN regexp_full_match(ibge_code, ' *[-+]?[0-9]{1,18} *')
            THEN try_cast(ibge_code AS BIGINT) END AS code
    FROM forecast_requests
)
LEFT JOIN upload_verdicts USING (request_id)
LEFT JOIN (
    SELECT request_id, arg_min(fault, days_back) AS count_fault
    FROM typed_counts
    WHERE fault IS NOT NULL
    GROUP BY ALL
) USING (request_id)
