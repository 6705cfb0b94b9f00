WITH marked AS (
    SELECT team, feature, usd,
           started_at - INTERVAL 1 HOUR
               <= lag(started_at) OVER (PARTITION BY team, model, request_body ORDER BY started_at, call_id)
                   AS is_repeat
    FROM ${shared/metered_once}
)
SELECT team, feature,
       count(*) AS calls,
       sum(usd)::DOUBLE AS cost_usd,
       count(*) FILTER (is_repeat) AS repeat_calls,
       coalesce(sum(usd) FILTER (is_repeat), 0)::DOUBLE AS repeat_cost_usd,
       repeat_cost_usd / nullif(sum(usd)::DOUBLE, 0) AS saving_share
FROM marked
GROUP BY team, feature
