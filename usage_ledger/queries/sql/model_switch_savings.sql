WITH groups AS (
    SELECT team, feature, sum(usd) AS usd, sum(input_tokens) AS input_tokens, sum(output_tokens) AS output_tokens,
           list(model) AS models, unnest((SELECT list(model_rates) FROM model_rates)) AS card
    FROM ${shared/staged}
    GROUP BY team, feature
),
priced AS (
    SELECT *, round((input_tokens * card.input_per_1k + output_tokens * card.output_per_1k) * 0.001, 8) AS candidate_usd
    FROM groups
)
SELECT team, feature,
       card.model AS candidate_model,
       usd::DOUBLE AS current_cost_usd,
       candidate_usd::DOUBLE AS candidate_cost_usd,
       (usd - candidate_usd)::DOUBLE AS saving_usd,
       len([used FOR used IN models IF used = card.model]) AS calls_on_candidate,
       (rank() OVER (PARTITION BY team, feature ORDER BY candidate_usd))::INTEGER AS price_rank
FROM priced
