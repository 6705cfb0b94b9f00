WITH lines AS (
    SELECT CASE grouping(team, feature, model) WHEN 0 THEN 'model' WHEN 1 THEN 'feature' WHEN 3 THEN 'team'
               ELSE 'month' END AS level,
           event_month, team, feature, model,
           count(*) AS calls,
           sum(input_tokens)::BIGINT AS input_tokens,
           sum(output_tokens)::BIGINT AS output_tokens,
           sum(usd)::DOUBLE AS cost_usd
    FROM (SELECT *, date_trunc('month', event_at)::DATE AS event_month FROM ${shared/staged_once})
    GROUP BY event_month, ROLLUP (team, feature, model)
)
SELECT *, cost_usd / nullif(max(cost_usd) FILTER (level = 'month') OVER (PARTITION BY event_month), 0) AS month_share
FROM lines
