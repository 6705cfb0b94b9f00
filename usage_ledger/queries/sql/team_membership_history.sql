WITH days AS (
    SELECT user_id, event_date::DATE AS day, team, count(*) AS calls, sum(usd) AS usd
    FROM ${shared/staged}
    WHERE user_id NOT IN ('', 'unknown') AND team NOT IN ('', 'unknown')
    GROUP BY user_id, event_date, team
    QUALIFY row_number() OVER (PARTITION BY user_id, event_date ORDER BY count(*) DESC, team) = 1
),
stretches AS (
    SELECT *, max(day) OVER (PARTITION BY user_id) AS latest_day,
           row_number() OVER (PARTITION BY user_id ORDER BY day)
               - row_number() OVER (PARTITION BY user_id, team ORDER BY day) AS stretch
    FROM days
)
SELECT user_id, team,
       min(day) AS first_day,
       max(day) AS last_day,
       sum(calls)::BIGINT AS calls,
       sum(usd)::DOUBLE AS cost_usd,
       max(day) = latest_day AS is_current
FROM stretches
GROUP BY user_id, team, stretch, latest_day
