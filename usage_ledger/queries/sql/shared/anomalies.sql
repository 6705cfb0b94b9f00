-- The anomaly mart of raw_events.
WITH hours AS (
    SELECT event_hour, team, model, count(*) AS call_count, sum(usd) AS usd,
           sum(ms)::DOUBLE / count(*) AS avg_latency_ms
    FROM ${shared/cleaned}
    WHERE team IS NOT NULL AND model IS NOT NULL
    GROUP BY ALL
),
scored AS (
    SELECT *, usd::DOUBLE AS hourly_cost_usd,
           (sum(usd) OVER pair)::DOUBLE / count(*) OVER pair AS avg_hourly_cost,
           stddev_samp(usd) OVER pair AS stddev_hourly_cost
    FROM hours
    WINDOW pair AS (PARTITION BY team, model)
)
SELECT event_hour, team, model, call_count, hourly_cost_usd, avg_latency_ms, avg_hourly_cost, stddev_hourly_cost,
       round((hourly_cost_usd / nullif(avg_hourly_cost, 0))::DECIMAL(30, 12), 2)::DOUBLE AS cost_ratio,
       coalesce(stddev_hourly_cost > 0 AND hourly_cost_usd > avg_hourly_cost + 2 * stddev_hourly_cost, false)
           AS is_anomaly
FROM scored
