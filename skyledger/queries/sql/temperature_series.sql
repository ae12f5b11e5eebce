SELECT timestamp_utc AS "time", temperature AS "value", city_name AS metric
FROM {{ default_range }}
ORDER BY 1
