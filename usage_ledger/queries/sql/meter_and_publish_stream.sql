SELECT * EXCLUDE (call_id) FROM ${meter_calls}
