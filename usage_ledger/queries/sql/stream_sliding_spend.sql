WITH events AS ${shared/staged_messages},
placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_at) - to_minutes(unnest([0, 5, 10])) AS window_start FROM events
)
SELECT window_start,
       window_start + INTERVAL 15 MINUTE AS window_end,
       team,
       count(*) AS call_count,
       sum(usd)::DOUBLE AS cost_usd,
       sum(input_tokens::BIGINT + output_tokens)::BIGINT AS total_tokens,
       (4 * sum(usd))::DOUBLE AS usd_per_hour
FROM placed
WHERE window_start + INTERVAL 17 MINUTE <= (SELECT max(event_at) FROM events)
GROUP BY window_start, team
