SELECT id, charge_id, request_id, team, cost_usd, amount_usd,
       (epoch_us(charged_at) - epoch_us(event_at)) // 1000000 AS delay_seconds,
       amount_usd IS DISTINCT FROM usd AS amount_differs
FROM ${shared/staged_once} JOIN (SELECT DISTINCT * FROM provider_charges) USING (request_id)
WHERE request_id <> '' AND epoch_us(charged_at) - epoch_us(event_at) BETWEEN -60000000 AND 86400000000
