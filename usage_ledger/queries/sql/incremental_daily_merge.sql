WITH raw_events AS ${shared/decoded}
SELECT * FROM ${shared/daily}
