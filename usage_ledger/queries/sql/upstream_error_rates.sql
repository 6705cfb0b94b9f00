SELECT date_trunc('hour', started_at) AS call_hour, model,
       count(*) AS calls,
       count(*) FILTER (status BETWEEN 200 AND 299) AS succeeded,
       count(*) FILTER (status = 429) AS rate_limited,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (status IS NULL) AS no_response,
       calls - succeeded - rate_limited - server_errors - no_response AS other_errors,
       (calls - succeeded) / calls AS failure_rate
FROM (SELECT DISTINCT call_id, started_at, model, status FROM ${shared/logged})
GROUP BY 1, 2
