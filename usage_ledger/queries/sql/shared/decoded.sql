-- The topic as rows of the event table.
WITH fields AS (
    SELECT topic_partition, topic_offset, appended_at, payload, doc,
           topic_partition * 281474976710656 + topic_offset AS id,
           if(json_type(doc, '$.event_ts') IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> 'event_ts' AS BIGINT), NULL)
               AS event_ts,
           if(json_type(doc, '$.team') IN ('ARRAY', 'OBJECT', 'BOOLEAN'), NULL, doc ->> 'team') AS team,
           if(json_type(doc, '$.user_id') IN ('ARRAY', 'OBJECT', 'BOOLEAN'), NULL, doc ->> 'user_id') AS user_id,
           if(json_type(doc, '$.feature') IN ('ARRAY', 'OBJECT', 'BOOLEAN'), NULL, doc ->> 'feature') AS feature,
           if(json_type(doc, '$.model') IN ('ARRAY', 'OBJECT', 'BOOLEAN'), NULL, doc ->> 'model') AS model,
           if(json_type(doc, '$.provider') IN ('ARRAY', 'OBJECT', 'BOOLEAN'), NULL, doc ->> 'provider') AS provider,
           if(json_type(doc, '$.input_tokens') IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> 'input_tokens' AS INTEGER),
               NULL)
               AS input_tokens,
           if(json_type(doc, '$.output_tokens') IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> 'output_tokens' AS INTEGER),
               NULL)
               AS output_tokens,
           if(json_type(doc, '$.cost_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(doc ->> 'cost_usd' AS DOUBLE),
               NULL)
               AS cost_usd,
           if(json_type(doc, '$.latency_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
               try_cast(doc ->> 'latency_ms' AS DOUBLE), NULL)
               AS latency_ms,
           if(json_type(doc, '$.request_id') IN ('ARRAY', 'OBJECT', 'BOOLEAN'), NULL, doc ->> 'request_id')
               AS request_id
    FROM ${shared/payloads}
)
SELECT *, make_timestamp(event_ts // 1000 * 1000000) AS event_at FROM fields
