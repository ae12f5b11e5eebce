WITH arrivals AS (
    SELECT city_name, country,
           date_diff('microsecond', timestamp_utc,
                     max(timestamp_utc) OVER (PARTITION BY city_name, country ORDER BY id)) AS lateness
    FROM {{ observations }}
    WHERE timestamp_utc IS NOT NULL
)
SELECT city_name, country, count(*) AS record_count, count(*) FILTER (lateness > 0) AS late_records,
       count(*) FILTER (lateness > 86400000000) AS late_over_day,
       max(lateness) // 1000000 AS max_lateness_seconds
FROM arrivals
GROUP BY ALL
