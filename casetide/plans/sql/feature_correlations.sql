SELECT a.feature AS first_column, b.feature AS second_column,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN corr(a.value, b.value) END AS correlation
FROM feature_values a
JOIN feature_values b USING (municipality, day)
WHERE a.split = 'train' AND a.position < b.position
GROUP BY a.feature, b.feature
