WITH daily AS (
    SELECT team, model, event_date::DATE AS day, count(*) AS calls, sum(usd) AS usd, sum(ms) AS ms
    FROM ${shared/staged_once}
    WHERE team IS NOT NULL AND model IS NOT NULL
    GROUP BY ALL
),
days AS (SELECT DISTINCT team, day AS switch_date FROM daily QUALIFY day > min(day) OVER (PARTITION BY team)),
sides AS (
    SELECT team, switch_date, model, is_new,
           coalesce(sum(calls) FILTER ((day >= switch_date) = is_new), 0)::BIGINT AS n,
           (sum(usd) FILTER ((day >= switch_date) = is_new))::DOUBLE / n AS cost_per_call,
           (sum(ms) FILTER ((day >= switch_date) = is_new))::DOUBLE / n AS latency_ms
    FROM days JOIN daily USING (team), (VALUES (false), (true)) AS both_sides (is_new)
    GROUP BY team, switch_date, model, is_new
),
teams AS (
    SELECT team, max(uses) AS most_used, sum(uses) AS all_calls
    FROM (SELECT team, sum(calls) AS uses FROM daily GROUP BY team, model)
    GROUP BY team
)
SELECT team, switch_date, a.model AS old_model, b.model AS new_model, (a.n + b.n - most_used)::BIGINT AS gained_calls,
       a.n AS old_calls, b.n AS new_calls, a.cost_per_call AS old_cost_per_call, b.cost_per_call AS new_cost_per_call,
       a.latency_ms AS old_latency_ms, b.latency_ms AS new_latency_ms
FROM sides a JOIN sides b USING (team, switch_date) JOIN teams USING (team)
WHERE NOT a.is_new AND b.is_new AND a.model <> b.model AND gained_calls >= 10 AND 20 * gained_calls >= all_calls
QUALIFY row_number() OVER (PARTITION BY team ORDER BY gained_calls DESC, switch_date, old_model, new_model) = 1
