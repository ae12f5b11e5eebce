SELECT id, city_name, "timestamp",
       coalesce(o.timestamp_utc, "timestamp" - INTERVAL 330 MINUTE) AS timestamp_utc,
       o.timestamp_utc IS NULL AND "timestamp" IS NOT NULL AS backfilled
FROM {{ observations }} o
