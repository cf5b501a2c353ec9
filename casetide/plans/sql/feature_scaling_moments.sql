SELECT feature, position, count(*) AS train_rows, avg(value) AS mean,
    if(min(value) = max(value), 1, stddev_pop(value)) AS scale,
    min(value) AS minimum, max(value) AS maximum, min(value) = max(value) AS constant
FROM feature_values
WHERE split = 'train' AND position <= 22
GROUP BY feature, position
