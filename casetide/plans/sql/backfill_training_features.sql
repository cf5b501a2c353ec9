SELECT date_trunc('month', day)::DATE AS month, count(*) AS feature_rows,
    count(DISTINCT municipality) AS municipalities, min(day) AS first_day, max(day) AS last_day,
    sum(cases_lead_1)::BIGINT AS label_sum,
    sum(cases_lag_2 + cases_lag_4 + cases_lag_7)::BIGINT AS lag_sum,
    sum(rain_mm_media_movel_10d) AS rain_sum
FROM build_training_features
GROUP BY ALL
