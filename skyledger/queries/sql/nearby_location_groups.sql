WITH RECURSIVE active AS (FROM cities_config WHERE is_active),
placed AS (FROM active WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
links AS (
    SELECT a.id AS here, b.id AS there
    FROM placed a JOIN placed b
        ON 2 * 6371 * asin(sqrt(least(1, sin(radians(a.latitude - b.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(a.longitude - b.longitude) / 2) ^ 2))) <= 3
), reach(id, other) AS (
    SELECT id, id FROM active
    UNION
    SELECT id, there FROM reach JOIN links ON here = other
)
SELECT id, city_name, min(other) AS group_id, count(*) AS group_size
FROM active JOIN reach USING (id)
GROUP BY ALL
