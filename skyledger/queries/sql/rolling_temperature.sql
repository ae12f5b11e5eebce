SELECT id, city_name, country, timestamp_utc, temperature, count(*) OVER last_day AS readings_24h,
       avg(temperature) OVER last_day AS avg_24h, min(temperature) OVER last_day AS min_24h,
       max(temperature) OVER last_day AS max_24h
FROM {{ distinct_readings }}
WHERE temperature BETWEEN -50 AND 60
WINDOW last_day AS (PARTITION BY city_name, country ORDER BY epoch_us(timestamp_utc)
                    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
