WITH window_events AS ${shared/decoded}
SELECT * FROM ${shared/windows}
WHERE window_end <= (SELECT max(event_at) FROM window_events) - INTERVAL 2 MINUTE
