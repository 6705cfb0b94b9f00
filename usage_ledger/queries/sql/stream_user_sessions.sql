WITH events AS (
    SELECT *,
           coalesce(event_at > lag(event_at) OVER (PARTITION BY user_id ORDER BY event_at) + INTERVAL 30 MINUTE, true)
               AS opens
    FROM ${shared/staged_messages}
    WHERE user_id NOT IN ('', 'unknown')
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_at) AS session FROM events)
SELECT user_id,
       min(event_at) AS session_start,
       max(event_at) AS last_event_at,
       count(*) AS calls,
       sum(usd)::DOUBLE AS cost_usd,
       sum(input_tokens::BIGINT + output_tokens)::BIGINT AS total_tokens
FROM numbered
GROUP BY user_id, session
HAVING max(event_at) + INTERVAL 32 MINUTE <= (SELECT max(event_at) FROM events)
