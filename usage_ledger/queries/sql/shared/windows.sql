-- Every one-minute window of whatever the enclosing statement calls window_events.
SELECT make_timestamp(event_ts // 60000 * 60000000) AS window_start,
       make_timestamp((event_ts // 60000 + 1) * 60000000) AS window_end,
       team, model,
       count(*) AS call_count,
       sum(cost_usd::DECIMAL(18, 8))::DOUBLE AS total_cost_usd,
       sum(latency_ms::DECIMAL(18, 2))::DOUBLE / count(latency_ms) AS avg_latency_ms,
       sum(input_tokens)::BIGINT AS input_tokens,
       sum(output_tokens)::BIGINT AS output_tokens,
       CASE WHEN sum(cost_usd::DECIMAL(18, 8)) > 0.01 THEN 'HIGH_COST' END AS anomaly_flag
FROM window_events
WHERE event_ts IS NOT NULL
GROUP BY 1, 2, 3, 4
