WITH points AS (
    SELECT latitude, longitude, count(*) AS record_count
    FROM legacy_weather
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
), pairs AS (
    SELECT p.latitude, p.longitude, c.id AS city_id, c.city_name, c.country,
           2 * 6371 * asin(sqrt(least(1, sin(radians(c.latitude - p.latitude) / 2) ^ 2
               + cos(radians(c.latitude)) * cos(radians(p.latitude))
               * sin(radians(c.longitude - p.longitude) / 2) ^ 2))) AS distance_km
    FROM points p JOIN cities_config c ON c.latitude BETWEEN p.latitude - 1 AND p.latitude + 1
    WHERE abs(c.latitude) <= 90 AND abs(c.longitude) <= 180
)
SELECT DISTINCT ON (latitude, longitude) *
FROM points LEFT JOIN (FROM pairs WHERE distance_km <= 25) USING (latitude, longitude)
ORDER BY latitude, longitude, round(distance_km, 9), city_id DESC
