WITH days AS (
    SELECT team, date_trunc('month', event_date)::DATE AS budget_month, event_date::DATE AS day, sum(usd) AS usd
    FROM ${shared/staged}
    WHERE team IS NOT NULL
    GROUP BY ALL
),
running AS (SELECT *, sum(usd) OVER (PARTITION BY team, budget_month ORDER BY day) AS so_far FROM days)
SELECT team, budget_month,
       budget::DOUBLE AS budget_usd,
       coalesce(sum(usd), 0)::DOUBLE AS spend_usd,
       CASE WHEN budget > 0 THEN spend_usd / budget::DOUBLE END AS used_share,
       min(day) FILTER (so_far > budget) AS exceeded_on
FROM running FULL JOIN ${shared/budgets} USING (team, budget_month)
GROUP BY team, budget_month, budget
