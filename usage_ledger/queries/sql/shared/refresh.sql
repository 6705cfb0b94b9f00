-- The outputs of a refresh of raw_events, at the time that the enclosing statement's clock gives.
WITH outputs (output_name, gated, row_count, usd) AS (
    SELECT 'stage_events', false, count(*), sum(usd) FROM ${shared/cleaned}
    UNION ALL
    SELECT 'daily_team_cost', false, count(*), sum(total_cost_usd::DECIMAL(18, 8)) FROM ${shared/daily}
    UNION ALL
    SELECT 'model_efficiency', false, count(DISTINCT (model, provider)), sum(usd) FROM ${shared/cleaned}
    UNION ALL
    SELECT 'cost_anomalies', false, count(*), sum(hourly_cost_usd::DECIMAL(18, 8)) FROM ${shared/anomalies}
    UNION ALL
    SELECT 'quality_suite', false, 12, NULL
    UNION ALL
    SELECT 'recent_anomalies', true, count(*), sum(hourly_cost_usd::DECIMAL(18, 8)) FROM ${shared/anomalies}
    WHERE is_anomaly AND event_hour >= (SELECT as_of FROM clock) - INTERVAL 1 HOUR
    UNION ALL
    SELECT 'team_cost_report', true, count(*), sum(total_cost_usd::DECIMAL(18, 8)) FROM ${shared/report}
),
gated_outputs AS (
    SELECT *, (SELECT count(*) FROM ${shared/verdicts} WHERE should_error)::INTEGER AS failed_checks FROM outputs
)
SELECT output_name,
       if(gated AND failed_checks > 0, 'withheld', 'built') AS status,
       if(status = 'built', row_count, NULL) AS row_count,
       if(status = 'built' AND output_name <> 'quality_suite', coalesce(usd, 0), NULL)::DOUBLE AS cost_usd,
       failed_checks
FROM gated_outputs
