SELECT month, feature, count(*) AS requests, avg(value) AS request_mean,
    (avg(value) - mean) / scale AS shift,
    count(*) FILTER (minimum - value > 1e-9) AS below_range,
    count(*) FILTER (value - maximum > 1e-9) AS above_range
FROM (
    UNPIVOT (
        SELECT date_trunc('month', submitted_at)::DATE AS month,
            f.* EXCLUDE (request_id, municipality, anchor_day, attributes_found)
        FROM build_scoring_features f
        JOIN (SELECT DISTINCT request_id, submitted_at FROM forecast_requests) USING (request_id)
    )
    ON COLUMNS(* EXCLUDE (month)) INTO NAME feature VALUE value
)
JOIN feature_scaling_moments USING (feature)
GROUP BY month, feature, mean, scale
