WITH letters AS (
    SELECT topic_partition, topic_offset, reason, try(decode(payload)) AS text,
           CASE WHEN try(json_array_length(text)) = 1 AND try(json_type(text, '$[0]')) = 'OBJECT' THEN text::JSON -> 0
                ELSE doc
           END AS mended
    FROM ${dead_letter_messages} JOIN ${shared/payloads} USING (topic_partition, topic_offset)
),
members AS (
    SELECT topic_partition, topic_offset, lower(member.key) AS name, member.type AS kind, member.value ->> '$' AS value
    FROM letters, json_each(mended) AS member
    WHERE regexp_full_match(member.key, '[A-Za-z_]+')
    QUALIFY row_number() OVER (
        PARTITION BY topic_partition, topic_offset, name ORDER BY member.key = name DESC, member.id DESC
    ) = 1
),
typed AS (
    SELECT *, if(kind IN ('ARRAY', 'OBJECT', 'BOOLEAN'), NULL, value) AS as_text,
           if(kind IN ('BIGINT', 'UBIGINT'), try_cast(value AS BIGINT), NULL) AS as_whole,
           if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(value AS DOUBLE), NULL) AS as_number,
           if(regexp_full_match(value, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z'),
               epoch_ms(try_strptime(value, '%Y-%m-%dT%H:%M:%S.%gZ')), NULL) AS as_time
    FROM members
),
fields AS (
    SELECT topic_partition, topic_offset,
           max(coalesce(as_whole, as_time)) FILTER (name = 'event_ts') AS event_ts,
           max(as_text) FILTER (name = 'team') AS team,
           max(as_text) FILTER (name = 'model') AS model,
           max(try_cast(as_whole AS INTEGER)) FILTER (name = 'input_tokens') AS input_tokens,
           max(try_cast(as_whole AS INTEGER)) FILTER (name = 'output_tokens') AS output_tokens,
           max(as_number) FILTER (name = 'cost_usd') AS stated_usd
    FROM typed
    GROUP BY ALL
),
priced AS (
    SELECT *,
           round((input_tokens::HUGEINT * coalesce(input_per_1k, 0.00059)
                  + output_tokens::HUGEINT * coalesce(output_per_1k, 0.00079)) * 0.001, 8)::DOUBLE AS listed_usd,
           coalesce(stated_usd, if(model IS NULL, NULL, listed_usd)) AS cost_usd
    FROM letters LEFT JOIN fields USING (topic_partition, topic_offset) LEFT JOIN model_rates USING (model)
)
SELECT topic_partition, topic_offset, reason AS first_reason,
       CASE WHEN mended IS NULL THEN reason
            WHEN event_ts IS NULL THEN 'no_time'
            WHEN team IS NULL THEN 'no_team'
            WHEN cost_usd IS NULL THEN 'no_cost'
            WHEN model IS NULL THEN 'no_model'
       END AS final_reason,
       event_ts, team, model, cost_usd
FROM priced
