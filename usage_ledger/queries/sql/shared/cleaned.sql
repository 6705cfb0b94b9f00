-- Staging of whatever the enclosing statement calls raw_events. usd and ms are the measures as exact decimals.
SELECT id,
       make_timestamp(event_ts // 1000 * 1000000) AS event_at,
       lower(trim(team, ' ')) AS team,
       lower(trim(user_id, ' ')) AS user_id,
       lower(trim(feature, ' ')) AS feature,
       lower(trim(model, ' ')) AS model,
       lower(trim(provider, ' ')) AS provider,
       coalesce(input_tokens, 0) AS input_tokens,
       coalesce(output_tokens, 0) AS output_tokens,
       coalesce(cost_usd, 0) AS cost_usd,
       coalesce(latency_ms, 0) AS latency_ms,
       request_id,
       make_timestamp(event_ts // 3600000 * 3600000000) AS event_hour,
       make_timestamp(event_ts // 86400000 * 86400000000) AS event_date,
       coalesce(cost_usd, 0)::DECIMAL(18, 8) AS usd,
       coalesce(latency_ms, 0)::DECIMAL(18, 2) AS ms
FROM raw_events
WHERE event_ts IS NOT NULL
