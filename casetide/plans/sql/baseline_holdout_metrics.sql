SELECT ordering, baseline, count(*) AS holdout_rows, sqrt(avg((y - p) ** 2)) AS rmse,
    CASE WHEN count(p) < 2 THEN NULL
        WHEN min(y) = max(y) THEN bool_and(y = p)::DOUBLE
        ELSE 1 - avg((y - p) ** 2) / var_pop(y) END AS r2
FROM (
    SELECT ordering, side, cases_lead_1 AS y,
        unnest(['lag_2', 'lag_7', 'lag_mean', 'train_mean']) AS baseline,
        unnest([
            cases_lag_2, cases_lag_7, (cases_lag_2 + cases_lag_4 + cases_lag_7) / 3, train_mean
        ]) AS p
    FROM (
        SELECT *,
            avg(cases_lead_1) FILTER (side = 'train') OVER (PARTITION BY ordering) AS train_mean
        FROM (
            SELECT *,
                unnest(['municipality', 'time']) AS ordering, unnest([split, time_split]) AS side
            FROM build_training_features
            JOIN ordered_holdout_split USING (municipality, day)
        )
    )
)
WHERE side = 'holdout'
GROUP BY ordering, baseline
