WITH flagged AS (
    SELECT *,
           event_hour - INTERVAL 1 HOUR IS DISTINCT FROM lag(event_hour)
               OVER (PARTITION BY team, model ORDER BY event_hour) AS opens
    FROM ${cost_anomalies}
    WHERE is_anomaly
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY team, model ORDER BY event_hour) AS episode FROM flagged
)
SELECT team, model,
       min(event_hour) AS episode_start,
       max(event_hour) + INTERVAL 1 HOUR AS episode_end,
       count(*) AS flagged_hours,
       sum(call_count)::BIGINT AS calls,
       sum(hourly_cost_usd::DECIMAL(18, 8))::DOUBLE AS cost_usd,
       cost_usd - flagged_hours * avg_hourly_cost AS excess_usd,
       max(hourly_cost_usd) AS peak_hour_usd
FROM numbered
GROUP BY team, model, episode, avg_hourly_cost
