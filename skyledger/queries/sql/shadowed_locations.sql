WITH keyed AS (
    SELECT id, city_name, country, replace(lower(city_name), ' ', '_') AS city_key
    FROM cities_config WHERE is_active
), winners AS (
    SELECT DISTINCT ON (city_key) * FROM keyed ORDER BY city_key, id DESC
)
SELECT k.*, w.id AS winner_id,
       CASE WHEN k.country <> w.country THEN 'other_country'
            WHEN k.city_name <> w.city_name THEN 'other_spelling'
            ELSE 'repeat' END AS kind
FROM keyed k JOIN winners w ON k.city_key = w.city_key AND k.id <> w.id
