WITH clocked AS (
    SELECT date_trunc('minute', event_at) + INTERVAL 1 MINUTE AS minute_end,
           coalesce(cost_usd, 0)::DECIMAL(18, 8) AS usd,
           max(event_at)
               OVER (ORDER BY epoch_us(appended_at) // 30000000 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS clock
    FROM ${shared/decoded}
    WHERE event_at IS NOT NULL
)
SELECT delay_minutes,
       (SELECT count(*) FROM clocked) AS timed_events,
       count(minute_end) AS late_events,
       coalesce(sum(usd), 0)::DOUBLE AS late_cost_usd,
       count(minute_end) / (SELECT nullif(count(*), 0) FROM clocked) AS late_share
FROM (VALUES (0), (2), (10), (60), (1440)) AS delays (delay_minutes)
LEFT JOIN clocked ON minute_end <= clock - to_minutes(delay_minutes)
GROUP BY delay_minutes
