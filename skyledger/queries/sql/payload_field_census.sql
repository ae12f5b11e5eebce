WITH sections AS (
    SELECT response_id, timezone('UTC', run_at) AS run, unnest(['root', 'current', 'daily']) AS section,
           unnest([document, json_extract(document, '$.current'), json_extract(document, '$.daily')]) AS part
    FROM {{ readable_responses }}
), fields AS (
    SELECT response_id, run, section, unnest(json_keys(part)) AS field,
           unnest(json_type(part, '$.*')) AS kind
    FROM sections
    WHERE json_type(part) = 'OBJECT'
)
SELECT section, field,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS responses, min(run) AS first_run, max(run) AS last_run
FROM fields
GROUP BY ALL
