WITH windowed AS (
    SELECT DISTINCT response_id, city_key, status,
           date_trunc('hour', timezone('UTC', requested_at)) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM forecast_responses
)
SELECT city_key, window_start, count(*) AS requests,
       count(*) FILTER (status IS DISTINCT FROM 200) AS errors
FROM windowed
GROUP BY ALL
HAVING errors >= 3 AND 2 * errors >= requests
