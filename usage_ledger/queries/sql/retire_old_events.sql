-- The last run is as of 1 April, so it keeps the thirty days from 2 March on.
SELECT if(epoch_ms(event_ts) < TIMESTAMP '2025-03-02', 'archive', 'events') AS store,
       epoch_ms(event_ts)::DATE AS event_date,
       lower(trim(team, ' ')) AS team,
       lower(trim(feature, ' ')) AS feature,
       lower(trim(model, ' ')) AS model,
       lower(trim(provider, ' ')) AS provider,
       count(*) AS calls,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
       coalesce(sum(cost_usd::DECIMAL(18, 8)), 0)::DOUBLE AS cost_usd
FROM inference_events
GROUP BY ALL
