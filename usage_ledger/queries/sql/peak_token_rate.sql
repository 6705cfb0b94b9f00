WITH spans AS (
    SELECT event_date, team, model, event_at,
           sum(input_tokens::BIGINT + output_tokens) OVER span AS tokens,
           count(*) OVER span AS calls
    FROM ${shared/staged}
    WINDOW span
        AS (PARTITION BY team, model ORDER BY event_at RANGE BETWEEN INTERVAL 59 SECOND PRECEDING AND CURRENT ROW)
)
SELECT event_date, team, model,
       max(tokens)::BIGINT AS peak_tokens,
       max(calls) AS peak_calls,
       first(event_at ORDER BY tokens DESC, event_at) AS peak_tokens_at
FROM spans
GROUP BY event_date, team, model
