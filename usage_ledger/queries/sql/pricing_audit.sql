WITH events AS (
    SELECT model AS sent_model, lower(trim(model, ' ')) AS model, coalesce(cost_usd, 0)::DECIMAL(18, 8) AS usd,
           coalesce(input_tokens, 0)::HUGEINT AS input_tokens, coalesce(output_tokens, 0)::HUGEINT AS output_tokens
    FROM inference_events
    WHERE event_ts IS NOT NULL
),
priced AS (
    SELECT *,
           round((input_tokens * coalesce(input_per_1k, 0.00059) + output_tokens * coalesce(output_per_1k,
               0.00079)) * 0.001, 8)
               AS card_usd
    FROM events LEFT JOIN model_rates USING (model)
)
SELECT model,
       input_per_1k IS NOT NULL AS listed,
       count(*) AS calls,
       count(*) FILTER (usd <> card_usd) AS mispriced_calls,
       count(*) FILTER (usd <> card_usd AND sent_model <> model) AS respelled_calls,
       sum(usd)::DOUBLE AS stored_cost_usd,
       sum(card_usd)::DOUBLE AS card_cost_usd,
       sum(usd - card_usd)::DOUBLE AS difference_usd
FROM priced
GROUP BY 1, 2
