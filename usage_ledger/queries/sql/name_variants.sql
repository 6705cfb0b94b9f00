SELECT dimension, raw_name,
       lower(trim(raw_name, ' ')) AS clean_name,
       count(*) AS calls,
       coalesce(sum(cost_usd::DECIMAL(18, 8)), 0)::DOUBLE AS cost_usd,
       count(*) OVER (PARTITION BY dimension, lower(trim(raw_name, ' '))) AS spellings
FROM inference_events UNPIVOT (raw_name FOR dimension IN (team, user_id, feature, model, provider))
GROUP BY dimension, raw_name
QUALIFY spellings > 1
