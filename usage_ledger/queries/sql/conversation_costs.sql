WITH RECURSIVE calls AS (
    SELECT call_id, user_id, input_tokens, usd,
           from_json(request -> 'messages', '[{"role": "VARCHAR", "content": "VARCHAR"}]') AS messages,
           from_json(response -> '$.choices[0].message', '{"role": "VARCHAR", "content": "VARCHAR"}') AS reply
    FROM ${shared/metered_once}
),
parents AS (
    SELECT b.call_id, min(a.call_id) AS parent_id
    FROM calls AS b
    JOIN (SELECT * FROM calls WHERE messages NOTNULL AND reply NOTNULL) AS a
      ON a.user_id = b.user_id AND to_json(list_append(a.messages, a.reply)) = to_json(b.messages[:-2])
    GROUP BY b.call_id
),
tree AS (
    SELECT call_id, call_id AS root_call_id, 1 AS depth FROM calls ANTI JOIN parents USING (call_id)
    UNION ALL
    SELECT parents.call_id, root_call_id, depth + 1 FROM tree JOIN parents ON parents.parent_id = tree.call_id
)
SELECT root_call_id, user_id,
       count(*) AS calls,
       max(depth) AS depth,
       sum(input_tokens)::BIGINT AS input_tokens,
       sum(usd)::DOUBLE AS cost_usd
FROM tree JOIN calls USING (call_id)
GROUP BY root_call_id, user_id
