SELECT min(id) AS id, event_ts, team, user_id, feature, model, provider, input_tokens, output_tokens, cost_usd,
       latency_ms,
       request_id, count(*) AS copies
FROM inference_events
WHERE request_id <> ''
GROUP BY ALL
UNION ALL
SELECT id, event_ts, team, user_id, feature, model, provider, input_tokens, output_tokens, cost_usd, latency_ms,
       request_id, count(*)
FROM inference_events
WHERE coalesce(request_id, '') = ''
GROUP BY ALL
