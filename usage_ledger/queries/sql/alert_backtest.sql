WITH events AS (
    SELECT event_hour, staged.team, staged.model, usd, appended_at
    FROM ${shared/staged_messages} AS staged JOIN ${shared/decoded} USING (id)
    WHERE staged.team IS NOT NULL AND staged.model IS NOT NULL
),
final AS (
    SELECT event_hour, team, model, sum(usd)::DOUBLE AS cost, stddev_samp(sum(usd)) OVER pair AS deviation,
           avg(sum(usd)) OVER pair + 2 * deviation AS threshold
    FROM events
    GROUP BY event_hour, team, model
    WINDOW pair AS (PARTITION BY team, model)
),
known_hours AS (
    SELECT final.event_hour AS run_hour, team, model, events.event_hour, sum(usd) AS usd
    FROM final JOIN events USING (team, model)
    WHERE appended_at < final.event_hour + INTERVAL 1 HOUR
    GROUP BY ALL
),
live AS (
    SELECT run_hour AS event_hour, team, model, (sum(usd) FILTER (known_hours.event_hour = run_hour))::DOUBLE AS cost,
           stddev_samp(usd) AS deviation, avg(usd) + 2 * deviation AS threshold
    FROM known_hours
    GROUP BY run_hour, team, model
)
SELECT event_hour, team, model,
       CASE WHEN live.deviation > 0 AND live.cost > live.threshold
                THEN if(final.deviation > 0 AND final.cost > final.threshold, 'confirmed', 'retracted')
            WHEN final.deviation > 0 AND final.cost > final.threshold THEN 'missed'
       END AS outcome,
       coalesce(live.cost, 0) AS live_cost_usd, live.threshold AS live_threshold_usd,
       final.cost AS final_cost_usd, final.threshold AS final_threshold_usd
FROM final LEFT JOIN live USING (event_hour, team, model)
WHERE outcome IS NOT NULL
