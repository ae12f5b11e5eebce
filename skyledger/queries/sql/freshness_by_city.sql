SELECT city_name, country, max(timestamp_utc) AS latest_utc,
       floor(date_diff('microsecond', latest_utc, TIMESTAMP '2024-04-08 12:00:00') / 1e6)::BIGINT
           AS age_seconds,
       CASE WHEN age_seconds > 3600 THEN 'stale' WHEN age_seconds >= 0 THEN 'fresh'
            WHEN age_seconds < 0 THEN 'future' ELSE 'unknown' END AS status
FROM {{ observations }}
GROUP BY city_name, country
