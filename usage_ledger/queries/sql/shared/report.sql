-- The team report of raw_events.
WITH teams AS (
    SELECT team,
           sum(call_count)::BIGINT AS total_calls,
           round(sum(total_cost_usd::DECIMAL(18, 8)), 6) AS usd,
           round(avg(avg_latency_ms)::DECIMAL(30, 9), 0)::DOUBLE AS avg_latency_ms
    FROM ${shared/daily}
    GROUP BY team
)
SELECT team, total_calls, usd::DOUBLE AS total_cost_usd, avg_latency_ms, (sum(usd) OVER ())::DOUBLE AS grand_total_usd
FROM teams
