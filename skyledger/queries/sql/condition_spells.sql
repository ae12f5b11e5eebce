WITH labelled AS (
    SELECT city_name, country, timestamp_utc,
           CASE WHEN weathercode BETWEEN 0 AND 3 THEN 'dry' WHEN weathercode IN (45, 48) THEN 'fog'
                WHEN weathercode BETWEEN 51 AND 99 THEN 'wet' END AS condition
    FROM {{ distinct_readings }}
    WHERE condition IS NOT NULL
), marked AS (
    SELECT *, if(condition = lag(condition) OVER city
                 AND timestamp_utc <= lag(timestamp_utc) OVER city + INTERVAL 90 MINUTE, 0, 1) AS opens
    FROM labelled
    WINDOW city AS (PARTITION BY city_name, country ORDER BY timestamp_utc)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY city_name, country ORDER BY timestamp_utc) AS spell FROM marked
)
SELECT city_name, country, min(timestamp_utc) AS spell_start, max(timestamp_utc) AS spell_end,
       condition, count(*) AS readings
FROM numbered
GROUP BY city_name, country, spell, condition
