WITH checked AS (
    SELECT *, coalesce(length(city_name) <= 100 AND length(country) <= 100
                       AND length(timezone) <= 50
                       AND latitude IS NOT NULL AND longitude IS NOT NULL, false) AS valid
    FROM city_additions
), judged AS (
    SELECT *,
           CASE WHEN NOT valid THEN 'rejected'
                WHEN EXISTS (FROM cities_config c
                             WHERE c.city_name = a.city_name AND c.country = a.country) THEN 'exists'
                WHEN EXISTS (FROM checked e
                             WHERE e.city_name = a.city_name AND e.country = a.country
                               AND e.valid AND e.addition_id < a.addition_id) THEN 'repeat'
                ELSE 'inserted' END AS outcome
    FROM checked a
)
SELECT addition_id, city_name, country, outcome,
       if(outcome = 'inserted', is_active, NULL) AS is_active,
       if(outcome = 'inserted', TIMESTAMP '2024-04-08 12:00:00', NULL) AS created_at
FROM judged
