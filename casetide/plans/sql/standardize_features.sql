SELECT municipality, day, split,
    max(scaled) FILTER (position = 1) AS rain_mm_media_movel_7d,
    max(scaled) FILTER (position = 2) AS rain_mm_media_movel_10d,
    max(scaled) FILTER (position = 3) AS temp_c_media_movel_7d,
    max(scaled) FILTER (position = 4) AS temp_c_media_movel_10d,
    max(scaled) FILTER (position = 5) AS humidity_pct_media_movel_7d,
    max(scaled) FILTER (position = 6) AS humidity_pct_media_movel_10d,
    max(scaled) FILTER (position = 7) AS wind_ms_media_movel_7d,
    max(scaled) FILTER (position = 8) AS wind_ms_media_movel_10d,
    max(scaled) FILTER (position = 9) AS town_name,
    max(scaled) FILTER (position = 10) AS uf,
    max(scaled) FILTER (position = 11) AS population,
    max(scaled) FILTER (position = 12) AS area_km2,
    max(scaled) FILTER (position = 13) AS progress_index,
    max(scaled) FILTER (position = 14) AS income,
    max(scaled) FILTER (position = 15) AS sanitation,
    max(scaled) FILTER (position = 16) AS cases_lag_2,
    max(scaled) FILTER (position = 17) AS cases_lag_4,
    max(scaled) FILTER (position = 18) AS cases_lag_7,
    max(scaled) FILTER (position = 19) AS mes,
    max(scaled) FILTER (position = 20) AS dia_da_semana,
    max(scaled) FILTER (position = 21) AS sin_mes,
    max(scaled) FILTER (position = 22) AS cos_mes,
    (max(value) FILTER (position = 23))::BIGINT AS cases_lead_1
FROM (
    SELECT *, (value - mean) / scale AS scaled
    FROM feature_values
    LEFT JOIN feature_scaling_moments USING (feature, position)
)
GROUP BY ALL
