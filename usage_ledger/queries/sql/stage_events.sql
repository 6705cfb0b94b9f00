SELECT * EXCLUDE (usd, ms) FROM ${shared/staged}
