WITH stamps AS (
    SELECT event_ts // 1000 AS finished, epoch_us(event_at) // 1000000 AS stamped, cost_usd FROM inference_events
)
SELECT make_timestamp(finished // 86400 * 86400000000) AS event_date,
       (stamped - finished) // 60 AS drift_minutes,
       count(*) AS events,
       count(*) FILTER (stamped // 86400 <> finished // 86400) AS wrong_day_events,
       coalesce(sum(cost_usd::DECIMAL(18, 8)), 0)::DOUBLE AS cost_usd
FROM stamps
WHERE abs(stamped - finished) >= 60
GROUP BY 1, 2
