WITH raw_events AS (SELECT DISTINCT * FROM inference_events WHERE team NOTNULL AND model NOTNULL AND cost_usd NOTNULL)
SELECT *, (SELECT count(*) FROM inference_events) - (SELECT count(*) FROM raw_events) AS quarantined_rows
FROM ${shared/report}
