SELECT timestamp_utc AS "time", humidity AS "value", city_name AS metric
FROM {{ default_range }}
WHERE humidity IS NOT NULL AND city_name IN ('Quenvarra', 'Port Ismerel', 'Tolvéssa')
ORDER BY 1
