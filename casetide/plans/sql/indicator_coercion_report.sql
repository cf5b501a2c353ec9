SELECT codigo_ibge, column_name, raw_text, try_cast(number AS DOUBLE) AS value,
    CASE WHEN coalesce(trim(raw_text, ' '), '') = '' THEN 'missing'
        WHEN number = '' THEN 'no_number'
        WHEN regexp_matches(rest, '[0-9]') THEN 'digits_lost'
        WHEN trim(rest, ' ') <> '' THEN 'text_dropped'
        ELSE 'whole' END AS outcome
FROM (
    SELECT *,
        regexp_extract(replace(raw_text, ',', '.'), '[-+]?[0-9]*\.?[0-9]+') AS number,
        regexp_replace(replace(raw_text, ',', '.'), '[-+]?[0-9]*\.?[0-9]+', '') AS rest
    FROM (
        SELECT codigo_ibge,
            unnest(['town_name', 'uf', 'income', 'sanitation']) AS column_name,
            unnest([town_name, uf, income, sanitation]) AS raw_text
        FROM municipal_indicators
    )
)
