SELECT municipality,
    max(value) FILTER (column_name = 'town_name' AND isfinite(value)) AS town_name,
    max(value) FILTER (column_name = 'uf' AND isfinite(value)) AS uf,
    max(population)::DOUBLE AS population,
    max(area_km2) FILTER (isfinite(area_km2)) AS area_km2,
    max(progress_index) FILTER (isfinite(progress_index)) AS progress_index,
    max(value) FILTER (column_name = 'income' AND isfinite(value)) AS income,
    max(value) FILTER (column_name = 'sanitation' AND isfinite(value)) AS sanitation
FROM winning_indicators
JOIN indicator_coercion_report USING (codigo_ibge)
GROUP BY municipality
