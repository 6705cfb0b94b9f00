-- Each message with doc: its payload if that is one JSON object, else null.
WITH texts AS (
    SELECT topic_partition, topic_offset, make_timestamp(epoch_us(appended_at)) AS appended_at, payload,
           try(decode(payload)) AS text
    FROM event_messages
)
SELECT * EXCLUDE (text), CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS doc FROM texts
