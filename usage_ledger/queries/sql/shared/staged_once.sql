-- The staged events, each id once.
SELECT DISTINCT * FROM ${shared/staged}
