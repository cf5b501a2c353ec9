WITH sound AS (
    SELECT v.municipality, day, v.measure, f.fault, CASE WHEN f.fault IS NULL THEN v.value END AS value
    FROM (
        SELECT * FROM readings_of_all_years
        UNPIVOT INCLUDE NULLS (value FOR measure IN (rain_mm, temp_c, humidity_pct, wind_ms))
    ) v
    LEFT JOIN weather_sensor_faults f ON f.municipality = v.municipality AND f.measure = v.measure
        AND f.value = v.value AND day BETWEEN first_day AND last_day
), averaged AS (
    SELECT *, avg(value) OVER (
        PARTITION BY municipality, measure, size ORDER BY day
        ROWS BETWEEN size PRECEDING AND 1 PRECEDING
    ) AS own
    FROM (SELECT *, unnest([7, 10]) AS size FROM sound)
), filled AS (
    SELECT *, coalesce(
        last_value(own IGNORE NULLS) OVER (PARTITION BY municipality, measure, size ORDER BY day DESC),
        last_value(own IGNORE NULLS) OVER (PARTITION BY municipality, measure, size ORDER BY day)
    ) AS mean
    FROM averaged
)
SELECT municipality, day,
    max(mean) FILTER (measure = 'rain_mm' AND size = 7) AS rain_mm_media_movel_7d,
    max(mean) FILTER (measure = 'rain_mm' AND size = 10) AS rain_mm_media_movel_10d,
    max(mean) FILTER (measure = 'temp_c' AND size = 7) AS temp_c_media_movel_7d,
    max(mean) FILTER (measure = 'temp_c' AND size = 10) AS temp_c_media_movel_10d,
    max(mean) FILTER (measure = 'humidity_pct' AND size = 7) AS humidity_pct_media_movel_7d,
    max(mean) FILTER (measure = 'humidity_pct' AND size = 10) AS humidity_pct_media_movel_10d,
    max(mean) FILTER (measure = 'wind_ms' AND size = 7) AS wind_ms_media_movel_7d,
    max(mean) FILTER (measure = 'wind_ms' AND size = 10) AS wind_ms_media_movel_10d,
    (count(fault) FILTER (size = 7))::INTEGER AS blanked
FROM filled
GROUP BY municipality, day
