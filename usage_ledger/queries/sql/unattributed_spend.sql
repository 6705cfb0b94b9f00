WITH marked AS (
    SELECT event_date, usd,
           coalesce(team, '') IN ('', 'unknown') AS team,
           coalesce(user_id, '') IN ('', 'unknown') AS user_id,
           coalesce(feature, '') IN ('', 'unknown') AS feature
    FROM ${shared/staged}
)
SELECT event_date, dimension,
       count(*) AS calls,
       sum(usd)::DOUBLE AS cost_usd,
       count(*) FILTER (missing) AS missing_calls,
       coalesce(sum(usd) FILTER (missing), 0)::DOUBLE AS missing_cost_usd,
       missing_cost_usd / nullif(cost_usd, 0) AS missing_share
FROM (SELECT *, team OR user_id OR feature AS "any" FROM marked)
UNPIVOT (missing FOR dimension IN (team, user_id, feature, "any"))
GROUP BY event_date, dimension
