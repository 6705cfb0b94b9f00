WITH raw_events AS (SELECT * FROM inference_events WHERE latency_ms IS NOT NULL),
ranked AS (
    SELECT event_date, model, latency_ms,
           count(*) OVER (PARTITION BY event_date, model ORDER BY latency_ms) AS at_or_below,
           count(*) OVER (PARTITION BY event_date, model) AS calls
    FROM ${shared/cleaned}
)
SELECT event_date, model, calls,
       min(latency_ms) FILTER (100 * at_or_below >= 50 * calls) AS p50_ms,
       min(latency_ms) FILTER (100 * at_or_below >= 95 * calls) AS p95_ms,
       min(latency_ms) FILTER (100 * at_or_below >= 99 * calls) AS p99_ms,
       max(latency_ms) AS max_ms,
       count(*) FILTER (latency_ms > 2000) / calls AS slow_share
FROM ranked
GROUP BY event_date, model, calls
