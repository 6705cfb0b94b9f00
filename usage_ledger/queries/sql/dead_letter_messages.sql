SELECT topic_partition, topic_offset, appended_at,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'not_object'
            WHEN event_ts IS NULL THEN 'no_time'
            WHEN team IS NULL THEN 'no_team'
            WHEN cost_usd IS NULL THEN 'no_cost'
            WHEN model IS NULL THEN 'no_model'
       END AS reason,
       coalesce(octet_length(payload), 0)::INTEGER AS payload_bytes
FROM ${shared/decoded}
WHERE reason IS NOT NULL
