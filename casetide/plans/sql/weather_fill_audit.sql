SELECT municipality, measure, window_rows,
    count(own) AS computed,
    count(later) FILTER (own IS NULL) AS backfilled,
    count(earlier) FILTER (later IS NULL) AS forward_filled,
    count(*) FILTER (coalesce(later, earlier) IS NULL) AS unfilled,
    count(*) - count(value) AS missing_values
FROM mean_sources
GROUP BY ALL
