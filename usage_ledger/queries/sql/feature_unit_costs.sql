SELECT feature,
       count(*) AS calls,
       sum(usd)::DOUBLE AS cost_usd,
       count(DISTINCT user_id) AS unique_users,
       count(DISTINCT team) AS unique_teams,
       sum(usd)::DOUBLE / count(*) AS cost_per_call,
       sum(usd)::DOUBLE / nullif(count(DISTINCT user_id), 0) AS cost_per_user,
       coalesce(sum(usd) FILTER (latency_ms < 500), 0)::DOUBLE AS fast_cost_usd,
       coalesce(sum(usd) FILTER (latency_ms > 2000), 0)::DOUBLE AS slow_cost_usd,
       first(model ORDER BY model_usd DESC, model) FILTER (model IS NOT NULL) AS main_model
FROM (SELECT *, sum(usd) OVER (PARTITION BY feature, model) AS model_usd FROM ${shared/staged})
GROUP BY feature
