SELECT event_hour, team, model, hourly_cost_usd, cost_ratio, count(*) OVER () AS anomaly_count
FROM ${cost_anomalies}
WHERE is_anomaly AND event_hour >= TIMESTAMP '2025-03-31 22:00:00'
