SELECT coalesce(strftime(timestamp_utc, '%Y-%m-%d'), 'none') AS obs_date, city_name,
       count(*) AS record_count, min(id) AS min_id, max(id) AS max_id,
       min(timestamp_utc) AS first_utc, max(timestamp_utc) AS last_utc
FROM {{ observations }}
GROUP BY ALL
