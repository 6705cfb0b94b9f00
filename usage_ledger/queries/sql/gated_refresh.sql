WITH raw_events AS (SELECT * FROM inference_events),
clock AS (SELECT TIMESTAMP '2025-03-31 23:00:00' AS as_of)
SELECT * FROM ${shared/refresh}
