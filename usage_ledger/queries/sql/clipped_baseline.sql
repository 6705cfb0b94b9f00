WITH RECURSIVE hours AS (SELECT team, model, usd FROM ${shared/hours} WHERE team IS NOT NULL AND model IS NOT NULL),
passes AS (
    SELECT team, model, 0 AS rounds, list(usd) AS kept, count(*) AS active_hours, sum(usd) AS usd
    FROM hours GROUP BY team, model
    UNION ALL
    SELECT team, model, rounds + 1, [cost FOR cost IN kept IF cost <= ceiling], active_hours, usd
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_samp(kept) AS ceiling FROM passes)
    WHERE list_max(kept) > ceiling AND list_min(kept) < list_max(kept)
)
SELECT team, model, active_hours,
       len(kept) AS kept_hours,
       rounds,
       list_sum(kept)::DOUBLE / len(kept) AS clipped_mean,
       list_stddev_samp(kept) AS clipped_stddev,
       (usd - list_sum(kept))::DOUBLE AS removed_cost_usd
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY team, model)
