WITH objects AS (
    SELECT appended_at, doc,
           ['event_ts', 'team', 'user_id', 'feature', 'model', 'provider',
            'input_tokens', 'output_tokens', 'cost_usd', 'latency_ms', 'request_id'] AS expected
    FROM ${shared/payloads}
    WHERE doc IS NOT NULL
),
fields AS (SELECT *, unnest(list_distinct(json_keys(doc) || expected)) AS field_name FROM objects)
SELECT field_name,
       CASE coalesce(json_type(doc, '/' || field_name), 'MISSING')
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'MISSING' THEN 'missing'
            ELSE 'number'
       END AS json_type,
       list_contains(expected, field_name) AS in_schema,
       count(*) AS messages,
       min(appended_at) AS first_seen,
       max(appended_at) AS last_seen
FROM fields
GROUP BY 1, 2, 3
