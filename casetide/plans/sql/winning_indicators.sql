-- The raw indicator row that stands for each municipality.
SELECT *, (codigo_ibge // 10 - (codigo_ibge % 10 < 0)::INT)::VARCHAR AS municipality
FROM municipal_indicators
QUALIFY row_number() OVER (PARTITION BY municipality ORDER BY codigo_ibge DESC) = 1
