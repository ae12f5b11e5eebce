SELECT DISTINCT ON (city_name) *
FROM {{ observations }}
ORDER BY city_name, timestamp_utc DESC NULLS FIRST, id DESC
