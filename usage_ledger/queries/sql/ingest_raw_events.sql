SELECT topic_partition, topic_offset, id, event_at, event_ts, team, user_id, feature, model, provider,
       input_tokens, output_tokens, cost_usd, latency_ms, request_id
FROM ${shared/decoded}
