-- The metered calls, each call_id once.
SELECT DISTINCT ON (call_id) * FROM ${shared/metered}
