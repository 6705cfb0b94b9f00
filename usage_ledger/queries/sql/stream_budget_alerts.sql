-- The events come in three batches, cut on 8 February and 25 March.
WITH batches AS (
    SELECT team, date_trunc('month', event_at)::DATE AS budget_month,
           (event_at >= TIMESTAMP '2025-02-08')::INTEGER + (event_at >= TIMESTAMP '2025-03-25')::INTEGER AS batch,
           sum(greatest(usd, 0)) AS usd
    FROM ${shared/staged}
    GROUP BY ALL
),
running AS (
    SELECT *, sum(usd) OVER (PARTITION BY team, budget_month ORDER BY batch) AS so_far,
           unnest([50, 80, 100]) AS threshold_pct
    FROM batches
)
SELECT team, budget_month, threshold_pct, budget::DOUBLE AS budget_usd, min(so_far)::DOUBLE AS spend_at_alert_usd
FROM running JOIN ${shared/budgets} USING (team, budget_month)
WHERE budget > 0 AND 100 * so_far >= threshold_pct * budget
GROUP BY ALL
