WITH polls AS (
    SELECT DISTINCT ON (city_key, run_at) city_key, run_at,
           [if(json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(v AS DOUBLE), NULL)
            FOR v IN json_extract(document, ['$.current.precipitation', '$.current.snowfall',
                                             '$.current.wind_gusts_10m'])] AS amounts
    FROM {{ readable_responses }}
    WHERE json_type(document, '$.current') = 'OBJECT'
    ORDER BY city_key, run_at, response_id DESC
)
SELECT city_key, timezone('UTC', run_at)::DATE AS run_date, count(*) AS polls,
       count(*) FILTER (amounts[1] > 0) AS wet_polls, sum(amounts[1]) AS precipitation_sum,
       sum(amounts[2]) AS snowfall_sum, max(amounts[3]) AS max_gust
FROM polls
GROUP BY ALL
