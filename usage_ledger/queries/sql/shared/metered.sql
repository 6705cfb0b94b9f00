-- The log rows that give an event, with the event's fields.
SELECT logged.*,
       epoch_us(finished_at) // 1000 AS event_ts,
       CASE WHEN regexp_matches(model, '^(gpt|o1)') THEN 'openai'
            WHEN regexp_matches(model, '^claude') THEN 'anthropic'
            WHEN regexp_matches(model, '^grok') THEN 'xai'
            WHEN regexp_matches(model, '^(llama|mixtral|gemma)') THEN 'groq'
            ELSE 'unknown'
       END AS provider,
       coalesce(stated_input, 0) AS input_tokens,
       coalesce(stated_output, 0) AS output_tokens,
       round((input_tokens::HUGEINT * coalesce(input_per_1k, 0.00059)
              + output_tokens::HUGEINT * coalesce(output_per_1k, 0.00079)) * 0.001, 8) AS usd,
       usd::DOUBLE AS cost_usd,
       round((epoch_us(finished_at) - epoch_us(started_at)) * 0.001, 2)::DOUBLE AS latency_ms,
       if(json_exists(response, '$.id'), response ->> 'id', '') AS request_id
FROM ${shared/logged} AS logged
LEFT JOIN model_rates USING (model)
WHERE reason IS NULL
