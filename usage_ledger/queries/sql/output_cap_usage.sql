WITH answers AS (
    SELECT feature, usd, output_tokens,
           if(json_type(request, '$.max_tokens') = 'UBIGINT', nullif(try_cast(request ->> 'max_tokens' AS INTEGER), 0),
               NULL)
               AS max_tokens,
           (response ->> '$.choices[0].finish_reason') = 'length' AS cut_off
    FROM ${shared/metered_once}
)
SELECT feature, max_tokens,
       count(*) AS calls,
       sum(usd)::DOUBLE AS cost_usd,
       count(*) FILTER (cut_off) AS cut_calls,
       coalesce(sum(usd) FILTER (cut_off), 0)::DOUBLE AS cut_cost_usd,
       sum(output_tokens) / count(*) AS avg_output_tokens,
       avg_output_tokens / max_tokens AS cap_fill
FROM answers
GROUP BY feature, max_tokens
