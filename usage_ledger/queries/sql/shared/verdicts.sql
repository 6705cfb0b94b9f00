-- The twelve checks on raw_events.
WITH staged AS ${shared/cleaned},
daily AS ${shared/daily},
counted (relation, column_name, check_name, failures) AS (
    SELECT 'raw', 'id', 'unique', count(*)
    FROM (SELECT id FROM raw_events WHERE id NOTNULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'raw', 'id', 'not_null', count(*) - count(id) FROM raw_events
    UNION ALL SELECT 'raw', 'team', 'not_null', count(*) - count(team) FROM raw_events
    UNION ALL SELECT 'raw', 'cost_usd', 'not_null', count(*) - count(cost_usd) FROM raw_events
    UNION ALL
    SELECT 'staged', 'id', 'unique', count(*)
    FROM (SELECT id FROM staged WHERE id NOTNULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'staged', 'id', 'not_null', count(*) - count(id) FROM staged
    UNION ALL SELECT 'staged', 'team', 'not_null', count(*) - count(team) FROM staged
    UNION ALL SELECT 'staged', 'cost_usd', 'not_null', count(*) - count(cost_usd) FROM staged
    UNION ALL SELECT 'staged', 'model', 'not_null', count(*) - count(model) FROM staged
    UNION ALL SELECT 'daily', 'event_date', 'not_null', count(*) - count(event_date) FROM daily
    UNION ALL SELECT 'daily', 'team', 'not_null', count(*) - count(team) FROM daily
    UNION ALL SELECT 'daily', 'total_cost_usd', 'not_null', count(*) - count(total_cost_usd) FROM daily
)
SELECT *, failures > 0 AS should_warn, failures > 0 AS should_error FROM counted
