SELECT event_hour, team, model,
       count(*) AS call_count,
       sum(usd)::DOUBLE AS hourly_cost_usd,
       sum(ms)::DOUBLE / count(*) AS avg_latency_ms
FROM ${shared/staged}
GROUP BY ALL
