WITH events AS ${shared/staged_once},
sources AS (
    SELECT user_id, event_at, max(id) AS id, arg_max(team, id) AS team
    FROM events
    WHERE team NOT IN ('', 'unknown') AND user_id NOT IN ('', 'unknown')
    GROUP BY user_id, event_at
)
SELECT e.id, e.user_id, e.event_at, e.cost_usd,
       if(s.event_at >= e.event_at - INTERVAL 7 DAY, s.team, NULL) AS filled_team,
       if(s.event_at >= e.event_at - INTERVAL 7 DAY, s.id, NULL) AS source_id
FROM events AS e ASOF LEFT JOIN sources AS s ON e.user_id = s.user_id AND e.event_at >= s.event_at
WHERE coalesce(e.team, '') IN ('', 'unknown')
