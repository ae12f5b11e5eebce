WITH filled AS (
    SELECT * REPLACE (coalesce(timestamp_utc, "timestamp" - INTERVAL 330 MINUTE) AS timestamp_utc),
           o.timestamp_utc IS NULL AND "timestamp" IS NOT NULL AS was_filled
    FROM {{ observations }} o
)
SELECT *,
       CASE WHEN timestamp_utc IS NOT NULL
                 AND id < max(id) OVER (PARTITION BY city_name, country, timestamp_utc) THEN 'duplicate'
            WHEN "timestamp" < TIMESTAMP '2024-03-09 12:00:00' THEN 'expired'
            ELSE 'kept' END AS fate
FROM filled
