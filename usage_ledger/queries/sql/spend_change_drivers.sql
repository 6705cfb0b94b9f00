WITH totals AS (
    SELECT team, model,
           coalesce(sum(input_tokens::BIGINT + output_tokens) FILTER (month(event_at) = 2), 0) AS tokens_before,
           coalesce(sum(input_tokens::BIGINT + output_tokens) FILTER (month(event_at) = 3), 0) AS tokens_after,
           (coalesce(sum(usd) FILTER (month(event_at) = 2), 0) * 100000000)::HUGEINT AS units_before,
           (coalesce(sum(usd) FILTER (month(event_at) = 3), 0) * 100000000)::HUGEINT AS units_after
    FROM ${shared/staged}
    WHERE event_at >= TIMESTAMP '2025-02-01' AND event_at < TIMESTAMP '2025-04-01'
    GROUP BY team, model
),
split AS (
    SELECT *,
           coalesce(round((units_after * tokens_before - units_before * tokens_after) / nullif(tokens_before, 0)), 0)
               AS price_units
    FROM totals
)
SELECT team, model, tokens_before::BIGINT AS tokens_before, tokens_after::BIGINT AS tokens_after,
       units_before / 1e8 AS cost_before_usd,
       units_after / 1e8 AS cost_after_usd,
       price_units / 1e8 AS price_effect_usd,
       (units_after - units_before - price_units) / 1e8 AS volume_effect_usd
FROM split
