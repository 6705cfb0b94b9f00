WITH raw_events AS (SELECT * FROM inference_events)
SELECT * FROM ${shared/anomalies}
