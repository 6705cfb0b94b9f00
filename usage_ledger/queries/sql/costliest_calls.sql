SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY usd DESC, id))::INTEGER AS cost_rank,
       id, team, user_id, feature, model, input_tokens, output_tokens, cost_usd,
       cost_usd / nullif((sum(usd) OVER same_model)::DOUBLE / count(*) OVER same_model, 0) AS times_model_mean
FROM ${shared/staged_once}
WINDOW same_model AS (PARTITION BY model)
QUALIFY cost_rank <= 20
