SELECT topic_partition,
       lag(topic_offset) OVER in_order + 1 AS first_missing,
       topic_offset - 1 AS last_missing,
       topic_offset - lag(topic_offset) OVER in_order - 1 AS missing_messages,
       make_timestamp(epoch_us(lag(appended_at) OVER in_order)) AS appended_before,
       make_timestamp(epoch_us(appended_at)) AS appended_after
FROM event_messages
WINDOW in_order AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing_messages > 0
