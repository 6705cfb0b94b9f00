SELECT date_trunc('week', event_at)::DATE AS week_start, team,
       coalesce(sum(usd) FILTER (provider = 'openai'), 0)::DOUBLE AS openai_usd,
       coalesce(sum(usd) FILTER (provider = 'anthropic'), 0)::DOUBLE AS anthropic_usd,
       coalesce(sum(usd) FILTER (provider = 'xai'), 0)::DOUBLE AS xai_usd,
       coalesce(sum(usd) FILTER (provider = 'groq'), 0)::DOUBLE AS groq_usd,
       coalesce(sum(usd) FILTER (coalesce(provider, '') NOT IN ('openai', 'anthropic', 'xai', 'groq')), 0)::DOUBLE
           AS other_usd,
       sum(usd)::DOUBLE AS total_usd,
       greatest(openai_usd, anthropic_usd, xai_usd, groq_usd, other_usd) / nullif(total_usd, 0) AS largest_share
FROM ${shared/staged}
GROUP BY 1, 2
