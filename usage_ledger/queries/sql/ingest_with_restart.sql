WITH stored AS (
    SELECT date_trunc('day', event_at)::TIMESTAMP AS event_date, count(*) AS events,
           sum(cost_usd::DECIMAL(18, 8)) AS usd
    FROM ${shared/decoded}
    GROUP BY ALL
),
windowed AS (
    SELECT date_trunc('day', window_start)::TIMESTAMP AS event_date, count(*) AS windows, sum(call_count) AS events,
           sum(total_cost_usd::DECIMAL(18, 8)) AS usd, count(anomaly_flag) AS flagged
    FROM ${shared/windows_across_restart}
    GROUP BY ALL
)
SELECT event_date,
       stored.events AS stored_events,
       coalesce(stored.usd, 0)::DOUBLE AS stored_cost_usd,
       coalesce(windows, 0) AS window_rows,
       coalesce(windowed.events, 0)::BIGINT AS windowed_events,
       coalesce(windowed.usd, 0)::DOUBLE AS windowed_cost_usd,
       coalesce(flagged, 0) AS high_cost_windows
FROM stored LEFT JOIN windowed USING (event_date)
