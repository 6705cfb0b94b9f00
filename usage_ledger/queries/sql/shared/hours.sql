-- The cost of each active hour of a team and model, null names included.
SELECT event_hour, team, model, count(*) AS calls, sum(usd) AS usd FROM ${shared/staged} GROUP BY ALL
