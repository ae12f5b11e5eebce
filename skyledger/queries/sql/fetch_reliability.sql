WITH requests AS (
    SELECT *, count(*) OVER (PARTITION BY run_at, floor(epoch(requested_at) / 60)) AS in_minute
    FROM (SELECT DISTINCT * FROM forecast_responses)
)
SELECT timezone('UTC', run_at) AS run_at, count(*) AS requests,
       count(*) FILTER (status IS DISTINCT FROM 200) AS errors,
       count(*) FILTER (status = 429) AS rate_limited, count(*) FILTER (status IS NULL) AS unanswered,
       errors / count(*) AS error_rate, avg(elapsed_ms) AS avg_elapsed_ms,
       max(elapsed_ms) AS max_elapsed_ms, max(in_minute) AS peak_per_minute
FROM requests
GROUP BY 1
