SELECT user_id,
       usd::DOUBLE AS cost_usd,
       row_number() OVER ranked AS spend_rank,
       sum(usd) OVER ranked / nullif(sum(usd) OVER (), 0) AS cumulative_share,
       sum(usd) OVER ranked - usd < 0.8 * sum(usd) OVER () AS in_top_80
FROM (SELECT user_id, sum(usd) AS usd FROM ${shared/staged} WHERE user_id NOT IN ('', 'unknown') GROUP BY user_id)
WINDOW ranked AS (ORDER BY usd DESC, user_id)
