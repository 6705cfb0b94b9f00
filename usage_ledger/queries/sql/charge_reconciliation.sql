WITH lines AS (
    SELECT DISTINCT charge_id, lower(trim(provider, ' ')) AS provider, request_id, amount_usd FROM provider_charges
),
charged AS (
    SELECT provider, request_id, count(*) AS n, coalesce(sum(amount_usd), 0) AS usd
    FROM lines
    WHERE request_id <> ''
    GROUP BY provider, request_id
),
metered AS (
    SELECT provider, request_id, count(*) AS n, sum(usd) AS usd
    FROM ${shared/staged_once}
    WHERE request_id <> '' AND provider IN (SELECT provider FROM lines)
    GROUP BY provider, request_id
)
SELECT provider, request_id,
       CASE WHEN charged.n IS NULL THEN 'not_charged' WHEN metered.n IS NULL THEN 'not_metered'
           ELSE 'amount_differs' END AS status,
       coalesce(metered.n, 0) AS metered_events,
       coalesce(metered.usd, 0)::DOUBLE AS metered_usd,
       coalesce(charged.n, 0) AS charge_lines,
       coalesce(charged.usd, 0)::DOUBLE AS charged_usd
FROM metered FULL JOIN charged USING (provider, request_id)
WHERE metered.usd IS DISTINCT FROM charged.usd
