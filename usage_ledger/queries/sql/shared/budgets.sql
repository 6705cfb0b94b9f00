-- Each named team's budget per month.
SELECT lower(trim(team, ' ')) AS team, budget_month, sum(amount_usd) AS budget
FROM budget_lines
WHERE team IS NOT NULL
GROUP BY ALL
