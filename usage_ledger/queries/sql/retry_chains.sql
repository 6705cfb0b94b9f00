WITH attempts AS (
    SELECT DISTINCT call_id, user_id, request_body, status, started_at, finished_at,
           coalesce(status NOT BETWEEN 200 AND 299, true) AS failed
    FROM ${shared/logged}
    WHERE request_body IS NOT NULL
),
linked AS (
    SELECT *,
           coalesce(lag(failed) OVER same AND started_at <= lag(finished_at) OVER same + INTERVAL 5 MINUTE, false)
               AS joins
    FROM attempts
    WINDOW same AS (PARTITION BY user_id, request_body ORDER BY started_at, call_id)
),
numbered AS (
    SELECT *,
           count(*) FILTER (NOT joins) OVER (PARTITION BY user_id, request_body ORDER BY started_at, call_id) AS chain
    FROM linked
)
SELECT first(call_id ORDER BY started_at, call_id) AS first_call_id,
       user_id,
       count(*) AS attempts,
       last(status ORDER BY started_at, call_id) AS last_status,
       NOT last(failed ORDER BY started_at, call_id) AS recovered,
       (epoch_us(last(finished_at ORDER BY started_at, call_id)) - epoch_us(min(started_at))) / 1000 AS elapsed_ms
FROM numbered
GROUP BY user_id, request_body, chain
HAVING first(failed ORDER BY started_at, call_id)
