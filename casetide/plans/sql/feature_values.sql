-- The feature table with one row per variable. Positions 1 to 22 are features; 23 is the label.
SELECT municipality, day, split, unnest(range(1, 24))::INT AS position,
    unnest([
        'rain_mm_media_movel_7d', 'rain_mm_media_movel_10d',
        'temp_c_media_movel_7d', 'temp_c_media_movel_10d',
        'humidity_pct_media_movel_7d', 'humidity_pct_media_movel_10d',
        'wind_ms_media_movel_7d', 'wind_ms_media_movel_10d',
        'town_name', 'uf', 'population', 'area_km2', 'progress_index', 'income', 'sanitation',
        'cases_lag_2', 'cases_lag_4', 'cases_lag_7',
        'mes', 'dia_da_semana', 'sin_mes', 'cos_mes', 'cases_lead_1'
    ]) AS feature,
    unnest([
        rain_mm_media_movel_7d, rain_mm_media_movel_10d,
        temp_c_media_movel_7d, temp_c_media_movel_10d,
        humidity_pct_media_movel_7d, humidity_pct_media_movel_10d,
        wind_ms_media_movel_7d, wind_ms_media_movel_10d,
        town_name, uf, population, area_km2, progress_index, income, sanitation,
        cases_lag_2, cases_lag_4, cases_lag_7,
        mes, dia_da_semana, sin_mes, cos_mes, cases_lead_1
    ]::DOUBLE[]) AS value
FROM build_training_features
JOIN ordered_holdout_split USING (municipality, day)
