-- Each log row with its headers resolved, its bodies if they are JSON objects, and why it gives no event, if so.
WITH opened AS (
    SELECT call_id, status, request_body,
           make_timestamp(epoch_us(started_at)) AS started_at,
           make_timestamp(epoch_us(finished_at)) AS finished_at,
           coalesce([h.value FOR h IN headers IF lower(h.name) = 'x-team' AND h.value NOTNULL][1], 'unknown') AS team,
           coalesce([h.value FOR h IN headers IF lower(h.name) = 'x-user-id' AND h.value NOTNULL][1], 'unknown')
               AS user_id,
           coalesce([h.value FOR h IN headers IF lower(h.name) = 'x-feature' AND h.value NOTNULL][1], 'unknown')
               AS feature,
           nullif([h.value FOR h IN headers IF lower(h.name) = 'x-model' AND h.value NOTNULL][1], '') AS override,
           CASE WHEN try(json_type(request_body)) = 'OBJECT' THEN request_body::JSON END AS request,
           CASE WHEN try(json_type(response_body)) = 'OBJECT' THEN response_body::JSON END AS response
    FROM api_calls
),
counted AS (
    SELECT *,
           if(json_type(response, '$.usage.prompt_tokens') IN ('BIGINT', 'UBIGINT'),
              try_cast(response ->> '$.usage.prompt_tokens' AS INTEGER), NULL) AS stated_input,
           if(json_type(response, '$.usage.completion_tokens') IN ('BIGINT', 'UBIGINT'),
              try_cast(response ->> '$.usage.completion_tokens' AS INTEGER), NULL) AS stated_output,
           if((request ->> 'model') IN (SELECT model FROM model_rates), request ->> 'model', 'llama-3.3-70b-versatile')
               AS called_model
    FROM opened
)
SELECT *, coalesce(override, called_model) AS model,
       CASE WHEN request IS NULL THEN 'bad_request'
            WHEN status IS NULL THEN 'no_response'
            WHEN status NOT BETWEEN 200 AND 299 THEN 'upstream_error'
            WHEN response IS NULL THEN 'bad_response'
            WHEN json_type(response, '$.usage') <> 'OBJECT'
              OR (json_exists(response, '$.usage.prompt_tokens') AND stated_input IS NULL)
              OR (json_exists(response, '$.usage.completion_tokens') AND stated_output IS NULL) THEN 'bad_usage'
       END AS reason
FROM counted
