-- The window table after two runs, with the run that wrote each row. The second run starts on 1 March.
WITH events AS ${shared/decoded},
marks AS (
    SELECT max(event_at) FILTER (appended_at < TIMESTAMP '2025-03-01') - INTERVAL 2 MINUTE AS first_mark,
           max(event_at) - INTERVAL 2 MINUTE AS second_mark
    FROM events
),
window_events AS (
    SELECT * FROM events
    WHERE appended_at < TIMESTAMP '2025-03-01'
       OR coalesce(date_trunc('minute', event_at) + INTERVAL 1 MINUTE > (SELECT first_mark FROM marks), true)
)
SELECT *, if(window_end <= (SELECT first_mark FROM marks), 1, 2) AS run_number
FROM ${shared/windows}
WHERE window_end <= (SELECT second_mark FROM marks)
