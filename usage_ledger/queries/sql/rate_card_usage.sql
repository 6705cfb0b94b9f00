SELECT model,
       rates.input_per_1k IS NOT NULL AS listed,
       CASE WHEN regexp_matches(model, '^(gpt|o1)') THEN 'openai'
            WHEN regexp_matches(model, '^claude') THEN 'anthropic'
            WHEN regexp_matches(model, '^grok') THEN 'xai'
            WHEN regexp_matches(model, '^(llama|mixtral|gemma)') THEN 'groq'
            ELSE 'unknown'
       END AS provider,
       coalesce(rates.input_per_1k, 0.00059)::DECIMAL(12, 8) AS input_per_1k,
       coalesce(rates.output_per_1k, 0.00079)::DECIMAL(12, 8) AS output_per_1k,
       count(id) AS calls,
       coalesce(sum(cost_usd::DECIMAL(18, 8)), 0)::DOUBLE AS stored_cost_usd,
       max(event_ts) AS last_used_ts
FROM inference_events FULL JOIN model_rates AS rates USING (model)
WHERE model IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
