WITH combinations AS (SELECT user_id, feature, sum(usd) AS usd FROM ${shared/staged} WHERE usd > 0 GROUP BY ALL)
SELECT user_id, feature, usd::DOUBLE AS estimated_cost_usd, (sum(usd) OVER ())::DOUBLE AS total_cost_usd
FROM combinations
QUALIFY 1000 * usd >= sum(usd) OVER ()
