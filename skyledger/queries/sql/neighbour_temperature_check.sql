WITH sites AS (
    SELECT latitude, longitude, avg(temperature) AS site_mean
    FROM {{ observations }}
    WHERE timestamp_utc BETWEEN '2024-04-07 12:00:00' AND '2024-04-08 12:00:00'
      AND temperature BETWEEN -50 AND 60 AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
)
SELECT s.*, count(o.site_mean) AS neighbours, avg(o.site_mean) AS neighbour_mean,
       neighbours >= 2 AND round(abs(s.site_mean - neighbour_mean), 9) > 5 AS suspect
FROM sites s
LEFT JOIN sites o ON (s.latitude <> o.latitude OR s.longitude <> o.longitude)
    AND 2 * 6371 * asin(sqrt(least(1, sin(radians(o.latitude - s.latitude) / 2) ^ 2
        + cos(radians(o.latitude)) * cos(radians(s.latitude))
        * sin(radians(o.longitude - s.longitude) / 2) ^ 2))) <= 25
GROUP BY s.latitude, s.longitude, s.site_mean
