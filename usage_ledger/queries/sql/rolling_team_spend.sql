WITH days AS (
    SELECT team, event_date::DATE AS day, count(*) AS calls, sum(usd) AS usd FROM ${shared/staged} GROUP BY ALL
),
calendar AS (
    SELECT team, unnest(generate_series(min(day), (SELECT max(day) FROM days), INTERVAL 1 DAY))::DATE AS spend_date
    FROM days
    GROUP BY team
)
SELECT calendar.team, spend_date,
       coalesce(sum(calls) FILTER (day = spend_date), 0)::BIGINT AS calls,
       coalesce(sum(usd) FILTER (day = spend_date), 0)::DOUBLE AS cost_usd,
       coalesce(sum(usd) FILTER (spend_date - day < 7), 0)::DOUBLE AS trailing_7d_usd,
       coalesce(sum(usd) FILTER (spend_date - day BETWEEN 7 AND 13), 0)::DOUBLE AS prior_7d_usd,
       coalesce(sum(usd) FILTER (day >= date_trunc('month', spend_date)), 0)::DOUBLE AS month_to_date_usd,
       trailing_7d_usd / nullif(prior_7d_usd, 0) AS week_ratio
FROM calendar JOIN days ON days.team IS NOT DISTINCT FROM calendar.team AND day <= spend_date
GROUP BY calendar.team, spend_date
