WITH raw_events AS (SELECT row_number() OVER () AS id, * FROM ${meter_calls})
SELECT *,
       (SELECT count(*) FROM ${shared/anomalies} WHERE is_anomaly AND event_hour >= TIMESTAMP '2025-03-31 22:00:00')
           AS anomaly_count
FROM ${shared/report}
