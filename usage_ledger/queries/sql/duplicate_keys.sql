SELECT column_name, unique_field, count(*) AS n_records
FROM (
    SELECT 'id' AS column_name, id::VARCHAR AS unique_field FROM inference_events
    UNION ALL
    SELECT 'request_id', request_id FROM inference_events
)
WHERE unique_field IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
