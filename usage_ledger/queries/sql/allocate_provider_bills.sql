-- Amounts are whole numbers of 1e-8 USD. A row owes owed / per_cent cents.
WITH lines AS (
    SELECT DISTINCT charge_id, lower(trim(provider, ' ')) AS provider, request_id,
           date_trunc('month', make_timestamp(epoch_us(charged_at)))::DATE AS bill_month,
           (coalesce(amount_usd, 0)::DECIMAL(28, 8) * 100000000)::HUGEINT AS units
    FROM provider_charges
),
owners AS (
    SELECT provider, request_id, team
    FROM ${shared/staged}
    WHERE request_id <> '' AND team NOT IN ('', 'unknown')
    QUALIFY row_number() OVER (PARTITION BY provider, request_id ORDER BY id) = 1
),
owned AS (
    SELECT provider, bill_month, team, sum(units) AS units
    FROM lines LEFT JOIN owners USING (provider, request_id)
    GROUP BY ALL
),
bills AS (
    SELECT provider, bill_month, sum(units) AS total,
           coalesce(sum(units) FILTER (team IS NULL), 0) AS pool,
           coalesce(sum(units) FILTER (team IS NOT NULL AND units > 0), 0) AS positive
    FROM owned
    GROUP BY ALL
),
payers AS (
    SELECT provider, bill_month, team, units AS direct, greatest(units, 0) AS weight FROM owned WHERE team IS NOT NULL
    UNION ALL
    SELECT provider, bill_month, NULL, 0, 1 FROM bills WHERE positive = 0
),
shares AS (
    SELECT *, greatest(positive, 1) AS all_weight, direct * all_weight + pool * weight AS owed,
           all_weight * 1000000 AS per_cent, (owed % per_cent + per_cent) % per_cent AS remainder,
           (owed - remainder) // per_cent AS cents, sign(total) * ((abs(total) + 500000) // 1000000) AS bill_cents
    FROM payers JOIN bills USING (provider, bill_month)
),
ranked AS (
    SELECT *, row_number() OVER (bill ORDER BY remainder DESC, team NULLS LAST) AS place,
           bill_cents - sum(cents) OVER bill AS lacking
    FROM shares
    WINDOW bill AS (PARTITION BY provider, bill_month)
)
SELECT provider, bill_month, team, direct / 1e8 AS direct_usd, pool * weight / all_weight / 1e8 AS shared_usd,
       ((cents + (place <= lacking)::INTEGER)::DECIMAL(18, 0) * 0.01)::DECIMAL(18, 2) AS payable_usd
FROM ranked
