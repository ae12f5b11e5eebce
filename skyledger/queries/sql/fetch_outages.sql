WITH runs AS (
    SELECT city_key, timezone('UTC', run_at) AS run, count(DISTINCT response_id) AS requests,
           count(*) FILTER (status = 200) > 0 AS succeeded
    FROM forecast_responses
    GROUP BY ALL
), failed AS (
    SELECT *, (SELECT min(run) FROM runs later
               WHERE later.city_key = r.city_key AND later.run > r.run AND later.succeeded) AS recovered_at
    FROM runs r
    WHERE NOT succeeded
)
SELECT city_key, min(run) AS first_run, max(run) AS last_run, count(*) AS failed_runs,
       sum(requests)::BIGINT AS failed_requests, recovered_at
FROM failed
GROUP BY ALL
HAVING count(*) >= 3
