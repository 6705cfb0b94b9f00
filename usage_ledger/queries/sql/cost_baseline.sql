SELECT team, model,
       count(*) AS active_hours,
       sum(usd)::DOUBLE / count(*) AS avg_hourly_cost,
       stddev_samp(usd) AS stddev_hourly_cost,
       max(usd)::DOUBLE AS max_hourly_cost,
       CASE WHEN min(usd) < max(usd) THEN avg_hourly_cost + 2 * stddev_hourly_cost END AS threshold_usd
FROM ${shared/hours}
GROUP BY team, model
