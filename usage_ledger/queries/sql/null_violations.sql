WITH staged AS ${shared/staged}
SELECT 'raw' AS relation, 'id' AS column_name, id, request_id FROM inference_events WHERE id IS NULL
UNION ALL SELECT 'raw', 'team', id, request_id FROM inference_events WHERE team IS NULL
UNION ALL SELECT 'raw', 'cost_usd', id, request_id FROM inference_events WHERE cost_usd IS NULL
UNION ALL SELECT 'staged', 'id', id, request_id FROM staged WHERE id IS NULL
UNION ALL SELECT 'staged', 'team', id, request_id FROM staged WHERE team IS NULL
UNION ALL SELECT 'staged', 'cost_usd', id, request_id FROM staged WHERE cost_usd IS NULL
UNION ALL SELECT 'staged', 'model', id, request_id FROM staged WHERE model IS NULL
