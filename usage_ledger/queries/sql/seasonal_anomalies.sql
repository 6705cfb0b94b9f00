WITH hours AS (
    SELECT event_hour, team, sum(usd)::DECIMAL(30, 10) AS usd FROM ${shared/staged} WHERE team IS NOT NULL GROUP BY ALL
),
centred AS (
    SELECT *, count(*) OVER peers AS peer_hours, median(usd) OVER peers AS middle
    FROM hours
    WINDOW peers AS (PARTITION BY team, hour(event_hour), isodow(event_hour) >= 6)
),
scored AS (
    SELECT *, median(abs(usd - middle)) OVER (PARTITION BY team, hour(event_hour), isodow(event_hour) >= 6) AS mad
    FROM centred
)
SELECT event_hour, team, usd::DOUBLE AS hourly_cost_usd, peer_hours, middle::DOUBLE AS median_usd,
       mad::DOUBLE AS mad_usd,
       peer_hours >= 6 AND mad > 0 AND usd > middle + 5 * mad AS is_anomaly
FROM scored
