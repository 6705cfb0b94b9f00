WITH staged AS ${shared/staged},
models AS (
    SELECT model, 1000 * sum(usd) / nullif(sum(output_tokens), 0) AS model_cost_per_1k FROM staged GROUP BY model
),
flagged AS (SELECT team, model, count(*) FILTER (is_anomaly) AS anomaly_hours FROM ${cost_anomalies} GROUP BY ALL)
SELECT team, model,
       count(DISTINCT event_date) AS active_days,
       count(*) AS calls,
       sum(usd)::DOUBLE AS cost_usd,
       anomaly_hours,
       1000 * sum(usd) / nullif(sum(output_tokens), 0) AS team_cost_per_1k,
       model_cost_per_1k
FROM staged JOIN flagged USING (team, model) JOIN models USING (model)
GROUP BY team, model, anomaly_hours, model_cost_per_1k
