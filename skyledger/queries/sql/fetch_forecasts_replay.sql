WITH answers AS (
    SELECT DISTINCT ON (run_at, city_key) *, count(*) OVER (PARTITION BY run_at, city_key) AS attempts
    FROM (SELECT DISTINCT * FROM forecast_responses)
    ORDER BY run_at, city_key, requested_at DESC, response_id DESC
), expected AS (
    SELECT city_key, unnest((SELECT list(DISTINCT run_at) FROM forecast_responses)) AS run_at
    FROM {{ resolve_locations }}
)
SELECT timezone('UTC', run_at) AS run_at, city_key, coalesce(attempts, 0) AS attempts,
       response_id, status,
       CASE WHEN response_id IS NULL THEN 'no_response'
            WHEN response_id IN (SELECT response_id FROM {{ readable_responses }}) THEN 'fetched'
            ELSE 'skipped' END AS result
FROM expected LEFT JOIN answers USING (run_at, city_key)
