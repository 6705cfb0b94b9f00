(
    WITH raw_events AS (SELECT * FROM ${shared/decoded} WHERE appended_at < TIMESTAMP '2025-03-01'),
    clock AS (SELECT 1 AS run_number, TIMESTAMP '2025-03-01 00:00:00' AS as_of)
    SELECT * FROM ${shared/hourly_run}
)
UNION ALL
(
    WITH raw_events AS ${shared/decoded},
    clock AS (SELECT 2 AS run_number, TIMESTAMP '2025-03-31 23:00:00' AS as_of)
    SELECT * FROM ${shared/hourly_run}
)
