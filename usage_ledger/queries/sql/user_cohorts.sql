WITH events AS (
    SELECT user_id, usd, date_trunc('week', event_at)::DATE AS week,
           date_trunc('week', min(event_at) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM ${shared/staged}
    WHERE user_id NOT IN ('', 'unknown')
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM events GROUP BY cohort_week)
SELECT cohort_week,
       ((week - cohort_week) // 7)::INTEGER AS weeks_since,
       cohort_users,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) / cohort_users AS retention,
       sum(usd)::DOUBLE AS cost_usd,
       sum(usd)::DOUBLE / count(DISTINCT user_id) AS cost_per_active_user
FROM events JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
