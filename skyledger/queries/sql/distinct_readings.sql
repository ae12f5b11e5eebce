SELECT DISTINCT ON (city_name, country, timestamp_utc) *
FROM {{ observations }}
WHERE timestamp_utc IS NOT NULL
ORDER BY city_name, country, timestamp_utc, id DESC
