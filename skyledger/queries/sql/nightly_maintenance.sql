SELECT city_name, country, count(*) AS rows_before,
       count(*) FILTER (was_filled) AS backfilled,
       count(*) FILTER (fate = 'duplicate') AS duplicates_removed,
       count(*) FILTER (fate = 'expired') AS expired,
       count(*) FILTER (fate = 'kept') AS rows_after,
       max(timestamp_utc) FILTER (fate = 'kept') AS latest_utc
FROM {{ maintained_rows }}
GROUP BY ALL
