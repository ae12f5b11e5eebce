WITH active AS (FROM cities_config WHERE is_active), reporting AS (
    SELECT city_name, country, count(*) AS record_count, max(timestamp_utc) AS latest_utc
    FROM {{ observations }} ANTI JOIN active USING (city_name, country)
    GROUP BY ALL
), matched AS (
    SELECT *, (SELECT arg_max(a.city_name, id) FROM active a
               WHERE a.country = r.country AND trim(replace(lower(a.city_name), '_', ' '), ' ')
                                             = trim(replace(lower(r.city_name), '_', ' '), ' ')
              ) AS configured_as
    FROM reporting r
)
SELECT city_name, country,
       CASE WHEN EXISTS (FROM cities_config c
                         WHERE c.city_name = m.city_name AND c.country = m.country) THEN 'inactive'
            WHEN configured_as IS NULL THEN 'not_configured'
            ELSE 'other_spelling' END AS reason,
       configured_as, record_count, latest_utc
FROM matched m
