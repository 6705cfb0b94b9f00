-- A user is above the cap if capping everyone at that user's spend would still pass the budget.
WITH users AS (
    SELECT team, date_trunc('month', event_at)::DATE AS budget_month, user_id, greatest(sum(usd), 0) AS usd
    FROM ${shared/staged}
    GROUP BY 1, 2, 3
),
weighed AS (
    SELECT team, budget_month, budget, own.usd, sum(least(other.usd, own.usd)) > budget AS capped
    FROM users AS own JOIN users AS other USING (team, budget_month) JOIN ${shared/budgets} USING (team, budget_month)
    GROUP BY team, budget_month, budget, own.user_id, own.usd
)
SELECT team, budget_month,
       budget::DOUBLE AS budget_usd,
       sum(usd)::DOUBLE AS spend_usd,
       count(*) AS team_users,
       (budget - coalesce(sum(usd) FILTER (NOT capped), 0)) / count(*) FILTER (capped) AS cap_usd,
       count(*) FILTER (capped) AS capped_users
FROM weighed
GROUP BY team, budget_month, budget
HAVING budget > 0 AND sum(usd) > budget
