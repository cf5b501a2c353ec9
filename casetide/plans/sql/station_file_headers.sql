-- The lower-cased column names of each non-empty weather file, and why it is rejected, if it is.
SELECT file_name, list(lower(name) ORDER BY position) AS names,
    CASE WHEN NOT bool_or(lower(name) = 'data_medicao') THEN 'missing_column'
        WHEN count(problem) > 0 THEN 'bad_titles' END AS fault
FROM normalize_column_titles
GROUP BY file_name
