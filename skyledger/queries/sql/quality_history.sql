SELECT as_of, count(id) AS total_records,
       count(*) FILTER (timestamp_utc > as_of) AS future_records,
       count(*) FILTER (timestamp_utc >= as_of - INTERVAL 1 HOUR
                        AND temperature NOT BETWEEN -50 AND 60) AS extreme_temperatures,
       ((future_records = 0)::INTEGER + (extreme_temperatures = 0)::INTEGER) || '/2' AS overall_score
FROM generate_series(TIMESTAMP '2024-03-09 12:00:00', TIMESTAMP '2024-04-08 12:00:00',
                     INTERVAL 1 HOUR) AS hours(as_of)
LEFT JOIN {{ observations }} ON created_at <= as_of AND timestamp_utc >= as_of - INTERVAL 24 HOUR
GROUP BY as_of
