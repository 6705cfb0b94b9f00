-- The daily mart of raw_events.
SELECT event_date, team, model, provider,
       count(*) AS call_count,
       sum(usd)::DOUBLE AS total_cost_usd,
       sum(usd)::DOUBLE / count(*) AS avg_cost_per_call,
       sum(input_tokens)::BIGINT AS total_input_tokens,
       sum(output_tokens)::BIGINT AS total_output_tokens,
       sum(ms)::DOUBLE / count(*) AS avg_latency_ms,
       min(latency_ms) AS min_latency_ms,
       max(latency_ms) AS max_latency_ms,
       count(DISTINCT user_id) AS unique_users,
       count(DISTINCT feature) AS unique_features,
       coalesce(sum(usd) FILTER (latency_ms < 500), 0)::DOUBLE AS fast_response_cost_usd,
       coalesce(sum(usd) FILTER (latency_ms > 2000), 0)::DOUBLE AS slow_response_cost_usd
FROM ${shared/cleaned}
GROUP BY ALL
