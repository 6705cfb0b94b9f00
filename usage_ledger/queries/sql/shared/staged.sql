-- The stored events, staged.
WITH raw_events AS (SELECT * FROM inference_events)
SELECT * FROM ${shared/cleaned}
