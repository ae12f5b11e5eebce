WITH attempts AS (
    SELECT *, row_number() OVER (poll ORDER BY requested_at, response_id) AS attempt,
           count(*) OVER poll AS attempts,
           min(requested_at) FILTER (status = 200) OVER poll AS recovered_at
    FROM (SELECT DISTINCT * FROM forecast_responses)
    WINDOW poll AS (PARTITION BY run_at, city_key)
)
SELECT status AS first_status, count(*) AS polls, count(*) FILTER (attempts > 1) AS retried,
       count(recovered_at) AS recovered,
       avg(epoch_us(recovered_at) - epoch_us(requested_at)) / 1e6 AS avg_recovery_seconds
FROM attempts
WHERE attempt = 1 AND status IS DISTINCT FROM 200
GROUP BY status
