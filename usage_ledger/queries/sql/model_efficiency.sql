SELECT model, provider,
       count(*) AS total_calls,
       sum(usd)::DOUBLE AS total_cost_usd,
       sum(usd)::DOUBLE / count(*) AS avg_cost_per_call,
       sum(ms)::DOUBLE / count(*) AS avg_latency_ms,
       sum(output_tokens)::BIGINT AS total_output_tokens,
       round((1000 * sum(usd) / nullif(sum(output_tokens), 0))::DECIMAL(30, 14), 6)::DOUBLE
           AS cost_per_1k_output_tokens,
       round((1000 * sum(output_tokens) / nullif(sum(ms), 0))::DECIMAL(30, 10), 2)::DOUBLE AS tokens_per_second,
       count(DISTINCT team) AS teams_using_model
FROM ${shared/staged}
GROUP BY model, provider
