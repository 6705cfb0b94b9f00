-- The topic's events, staged.
WITH raw_events AS ${shared/decoded}
SELECT * FROM ${shared/cleaned}
