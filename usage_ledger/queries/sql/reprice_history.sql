SELECT id, event_at, e.model,
       cost_usd AS stored_cost_usd,
       CASE WHEN change_id NOTNULL THEN 'history' WHEN card.model NOTNULL THEN 'card' ELSE 'fallback' END
           AS price_source,
       change_id,
       round((input_tokens::HUGEINT * coalesce(dated.input_per_1k, card.input_per_1k, 0.00059)
              + output_tokens::HUGEINT * coalesce(dated.output_per_1k, card.output_per_1k, 0.00079)) * 0.001, 8)::DOUBLE
           AS repriced_cost_usd
FROM ${shared/staged_once} AS e
LEFT JOIN model_rates AS card ON card.model = e.model
LEFT JOIN rate_changes AS dated
       ON dated.model = e.model AND epoch_us(effective_at) <= epoch_us(event_at)
      AND dated.input_per_1k NOTNULL AND dated.output_per_1k NOTNULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_at DESC, change_id DESC) = 1
