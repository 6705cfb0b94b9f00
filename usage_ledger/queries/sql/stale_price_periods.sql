WITH days AS (
    SELECT model, event_at::DATE AS day, count(*) AS calls,
           count(*) FILTER (stored_cost_usd <> repriced_cost_usd) AS mispriced,
           sum(stored_cost_usd::DECIMAL(18, 8)) AS stored,
           sum(repriced_cost_usd::DECIMAL(24, 8)) AS due
    FROM ${reprice_history}
    WHERE price_source <> 'fallback'
    GROUP BY 1, 2
),
stale AS (
    SELECT *,
           (SELECT max(good.day) FROM days AS good
            WHERE good.model = days.model AND good.day < days.day AND 2 * good.mispriced <= good.calls) AS last_good_day
    FROM days
    WHERE 2 * mispriced > calls
)
SELECT model,
       min(day) AS first_day,
       max(day) AS last_day,
       sum(calls)::BIGINT AS calls,
       sum(mispriced)::BIGINT AS mispriced_calls,
       sum(stored)::DOUBLE AS stored_cost_usd,
       sum(stored - due)::DOUBLE AS overbilled_usd
FROM stale
GROUP BY model, last_good_day
