WITH marked AS (
    SELECT *,
           coalesce(topic_offset <= max(topic_offset) FILTER (appended_at < TIMESTAMP '2025-02-08')
                                    OVER (PARTITION BY topic_partition), false) AS skipped
    FROM ${shared/decoded}
)
SELECT topic_partition,
       count(*) FILTER (skipped) AS skipped_messages,
       count(*) FILTER (NOT skipped) AS stored_messages,
       min(topic_offset) FILTER (NOT skipped) AS first_offset,
       max(topic_offset) FILTER (NOT skipped) AS last_offset,
       coalesce(sum(cost_usd::DECIMAL(18, 8)) FILTER (NOT skipped), 0)::DOUBLE AS stored_cost_usd
FROM marked
GROUP BY topic_partition
