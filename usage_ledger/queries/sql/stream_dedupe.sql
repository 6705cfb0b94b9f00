WITH events AS (
    SELECT event_ts, team, user_id, feature, model, provider, input_tokens, output_tokens, cost_usd, latency_ms,
           request_id
    FROM ${shared/decoded}
    WHERE event_ts IS NOT NULL
)
SELECT DISTINCT * FROM events WHERE request_id <> ''
UNION ALL
SELECT * FROM events WHERE coalesce(request_id, '') = ''
