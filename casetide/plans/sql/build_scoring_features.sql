SELECT request_id, municipality, anchor_day, attributes_found,
    coalesce(COLUMNS(* EXCLUDE (request_id, municipality, anchor_day, attributes_found)), 0),
    month(anchor_day)::INT AS mes,
    (isodow(anchor_day) - 1)::INT AS dia_da_semana,
    sin(2 * pi() * month(anchor_day) / 12) AS sin_mes,
    cos(2 * pi() * month(anchor_day) / 12) AS cos_mes
FROM (
    SELECT v.municipality, i.municipality IS NOT NULL AS attributes_found,
        means.*, i.* EXCLUDE (municipality), lags.* EXCLUDE (request_id)
    FROM validate_requests v
    JOIN (
        SELECT request_id, max(day) + 1 AS anchor_day,
            avg(rain_mm) FILTER (recency <= 7) AS rain_mm_media_movel_7d,
            avg(rain_mm) FILTER (recency <= 10) AS rain_mm_media_movel_10d,
            avg(temp_c) FILTER (recency <= 7) AS temp_c_media_movel_7d,
            avg(temp_c) FILTER (recency <= 10) AS temp_c_media_movel_10d,
            avg(humidity_pct) FILTER (recency <= 7) AS humidity_pct_media_movel_7d,
            avg(humidity_pct) FILTER (recency <= 10) AS humidity_pct_media_movel_10d,
            avg(wind_ms) FILTER (recency <= 7) AS wind_ms_media_movel_7d,
            avg(wind_ms) FILTER (recency <= 10) AS wind_ms_media_movel_10d
        FROM read_request_uploads
        GROUP BY ALL
    ) means USING (request_id)
    JOIN (
        SELECT request_id,
            max(typed_cases) FILTER (days_back = 2) AS cases_lag_2,
            max(typed_cases) FILTER (days_back = 4) AS cases_lag_4,
            max(typed_cases) FILTER (days_back = 7) AS cases_lag_7
        FROM typed_counts
        GROUP BY ALL
    ) lags USING (request_id)
    LEFT JOIN load_indicators i ON i.municipality = v.municipality
    WHERE reject_reason IS NULL
)
