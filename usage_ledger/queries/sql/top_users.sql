WITH users AS (
    SELECT date_trunc('month', event_at)::DATE AS event_month, team, user_id, count(*) AS calls, sum(usd) AS usd
    FROM ${shared/staged}
    GROUP BY ALL
),
shared AS (
    SELECT *, usd::DOUBLE / nullif(sum(usd) OVER (PARTITION BY event_month, team), 0)::DOUBLE AS team_share FROM users
)
SELECT event_month, team,
       (row_number() OVER (PARTITION BY event_month, team ORDER BY usd DESC, user_id))::INTEGER AS spend_rank,
       user_id, calls, usd::DOUBLE AS cost_usd, team_share
FROM shared
WHERE user_id IS NOT NULL
QUALIFY spend_rank <= 10
