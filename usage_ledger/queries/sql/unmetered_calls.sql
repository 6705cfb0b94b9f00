SELECT call_id, started_at, status, team, reason FROM ${shared/logged} WHERE reason IS NOT NULL
