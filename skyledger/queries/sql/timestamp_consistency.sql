SELECT country,
       CASE WHEN "timestamp" IS NULL OR timestamp_utc IS NULL THEN 'missing_time'
            WHEN zone IS NULL THEN 'unknown_zone'
            WHEN "timestamp" = timezone(zone, timezone('UTC', timestamp_utc)) THEN 'consistent'
            WHEN "timestamp" = timestamp_utc THEN 'unconverted'
            WHEN "timestamp" = timestamp_utc + INTERVAL 330 MINUTE THEN 'collector_clock'
            ELSE 'other' END AS verdict,
       count(*) AS record_count, count(DISTINCT city_name) AS cities
FROM {{ zoned_rows }}
GROUP BY ALL
