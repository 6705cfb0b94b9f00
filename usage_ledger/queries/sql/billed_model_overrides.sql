WITH priced AS (
    SELECT team, called_model, calls.model AS billed_model, usd,
           round((input_tokens::HUGEINT * coalesce(input_per_1k, 0.00059)
                  + output_tokens::HUGEINT * coalesce(output_per_1k, 0.00079)) * 0.001, 8) AS called_usd
    FROM ${shared/metered_once} AS calls LEFT JOIN model_rates ON model_rates.model = called_model
    WHERE calls.model <> called_model
)
SELECT team, called_model, billed_model,
       count(*) AS calls,
       sum(usd)::DOUBLE AS billed_cost_usd,
       sum(called_usd)::DOUBLE AS called_cost_usd,
       sum(usd - called_usd)::DOUBLE AS difference_usd
FROM priced
GROUP BY ALL
