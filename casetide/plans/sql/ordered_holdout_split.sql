SELECT municipality, day,
    position, if(position > n - ceil(n / 5), 'holdout', 'train') AS split,
    time_position, if(time_position > n - ceil(n / 5), 'holdout', 'train') AS time_split
FROM (
    SELECT municipality, day, count(*) OVER () AS n,
        row_number() OVER (ORDER BY municipality, day) AS position,
        row_number() OVER (ORDER BY day, municipality) AS time_position
    FROM build_training_features
)
