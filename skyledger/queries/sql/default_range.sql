SELECT *
FROM {{ observations }}
WHERE timestamp_utc BETWEEN '2024-04-01 12:00:00' AND '2024-04-08 18:00:00'
