WITH hours AS (SELECT * FROM ${shared/hours} WHERE team IS NOT NULL AND model IS NOT NULL)
SELECT own.event_hour, own.team, own.model,
       own.usd::DOUBLE AS hourly_cost_usd,
       count(past.usd) AS baseline_hours,
       sum(past.usd)::DOUBLE / count(past.usd) AS baseline_mean,
       stddev_samp(past.usd) AS baseline_stddev,
       baseline_hours >= 6 AND min(past.usd) < max(past.usd) AND hourly_cost_usd > baseline_mean + 2 * baseline_stddev
           AS is_anomaly
FROM hours AS own
LEFT JOIN hours AS past
       ON past.team = own.team AND past.model = own.model
      AND past.event_hour < own.event_hour AND past.event_hour >= own.event_hour - INTERVAL 168 HOUR
GROUP BY own.event_hour, own.team, own.model, own.usd
