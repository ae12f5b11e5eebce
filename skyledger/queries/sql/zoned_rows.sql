SELECT o.*, z.name AS zone
FROM {{ observations }} o LEFT JOIN pg_timezone_names() z ON z.name = o.timezone
