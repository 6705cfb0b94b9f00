WITH events AS (SELECT * FROM ${shared/staged} WHERE team IS NOT NULL AND model IS NOT NULL),
hours AS (SELECT event_hour, team, model, count(*) AS call_count, sum(usd) AS usd FROM events GROUP BY ALL),
baseline AS (
    SELECT team, model, sum(usd)::DOUBLE / count(*) AS avg_hourly_cost,
           avg_hourly_cost + 2 * stddev_samp(usd) AS threshold_usd
    FROM hours
    WHERE event_hour < TIMESTAMP '2025-03-01'
    GROUP BY team, model
    HAVING min(usd) < max(usd)
)
SELECT event_hour, team, model, call_count, usd::DOUBLE AS hourly_cost_usd, avg_hourly_cost, threshold_usd
FROM hours JOIN baseline USING (team, model)
WHERE event_hour >= TIMESTAMP '2025-03-01'
  AND event_hour + INTERVAL 62 MINUTE <= (SELECT max(event_at) FROM events)
  AND usd > threshold_usd
