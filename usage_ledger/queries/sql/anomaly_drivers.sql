SELECT event_hour, team, model,
       (row_number()
           OVER (PARTITION BY event_hour, team, model ORDER BY sum(usd) DESC, user_id NULLS LAST,
               feature NULLS LAST))::INTEGER
           AS driver_rank,
       user_id, feature,
       count(*) AS calls,
       sum(usd)::DOUBLE AS cost_usd,
       sum(usd)::DOUBLE / nullif(hourly_cost_usd, 0) AS hour_share
FROM ${shared/staged} JOIN ${cost_anomalies} USING (event_hour, team, model)
WHERE is_anomaly
GROUP BY event_hour, team, model, user_id, feature, hourly_cost_usd
QUALIFY driver_rank <= 3
