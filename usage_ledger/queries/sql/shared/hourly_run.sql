-- One scheduled run: the refresh of raw_events, and the two ingested tables as they are after clock's run_number.
WITH refreshed AS ${shared/refresh},
ingested (output_name, row_count, usd) AS (
    SELECT 'event_table', count(*), sum(cost_usd::DECIMAL(18, 8)) FROM raw_events
    UNION ALL
    SELECT 'window_table', count(*), sum(total_cost_usd::DECIMAL(18, 8)) FROM ${shared/windows_across_restart}
    WHERE run_number <= (SELECT run_number FROM clock)
)
SELECT (SELECT run_number FROM clock) AS run_number, *
FROM (
    SELECT * FROM refreshed
    UNION ALL
    SELECT output_name, 'built', row_count, coalesce(usd, 0)::DOUBLE, (SELECT max(failed_checks) FROM refreshed)
    FROM ingested
)
