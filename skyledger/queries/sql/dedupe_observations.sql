SELECT id, city_name, country, timestamp_utc, temperature, humidity, count(*) OVER reading AS copies
FROM {{ observations }}
WINDOW reading AS (PARTITION BY city_name, country, timestamp_utc, if(timestamp_utc IS NULL, id, 0))
QUALIFY id = max(id) OVER reading
