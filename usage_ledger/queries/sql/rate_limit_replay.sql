-- After a minute without calls the allowance is full again, so each such call begins a replay of its own.
WITH RECURSIVE calls AS MATERIALIZED (
    SELECT staged.user_id, staged.event_at, usd,
           greatest(staged.input_tokens::BIGINT + staged.output_tokens, 0) AS need,
           row_number() OVER in_order AS place, coalesce(event_ts - lag(event_ts) OVER in_order, 60000) AS pause
    FROM ${shared/staged_once} AS staged JOIN (SELECT DISTINCT id, event_ts FROM inference_events) USING (id)
    WHERE staged.user_id NOT IN ('', 'unknown')
    WINDOW in_order AS (PARTITION BY staged.user_id ORDER BY event_ts, id)
),
replayed AS (
    SELECT *, 60000::BIGINT AS allowance FROM calls WHERE pause >= 60000
    UNION ALL
    SELECT calls.*, least(last.allowance - if(last.need > last.allowance, 0, last.need) + calls.pause, 60000)
    FROM replayed AS last JOIN calls ON calls.user_id = last.user_id AND calls.place = last.place + 1
    WHERE calls.pause < 60000
)
SELECT user_id, event_at::DATE AS event_date, count(*) AS calls, sum(usd)::DOUBLE AS cost_usd,
       count(*) FILTER (need > allowance) AS rejected_calls,
       coalesce(sum(need) FILTER (need > allowance), 0)::BIGINT AS rejected_tokens,
       coalesce(sum(usd) FILTER (need > allowance), 0)::DOUBLE AS rejected_cost_usd,
       min(event_at) FILTER (need > allowance) AS first_rejected_at
FROM replayed
GROUP BY ALL
