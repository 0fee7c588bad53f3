-- Calls, tokens and spend per model, stage and month of saving, over every stored attempt.
WITH parsed AS (
    SELECT log_id, saved_at,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 2) AS model,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 3) AS stage,
           CASE WHEN json_valid(body) THEN body END AS doc
    FROM response_log
    WHERE regexp_matches(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$')
), usage AS (
    SELECT *, coalesce(json_type(doc, '$.response') = 'OBJECT', false) AS ok FROM parsed
), tokens AS (
    SELECT *,
           CASE WHEN ok THEN TRY_CAST(json_extract(doc, '$.response.usage.input_tokens') AS BIGINT) END AS i,
           CASE WHEN ok THEN TRY_CAST(json_extract(doc, '$.response.usage.cached_tokens') AS BIGINT) END AS c,
           CASE WHEN ok THEN TRY_CAST(json_extract(doc, '$.response.usage.output_tokens') AS BIGINT) END AS o
    FROM usage
)
SELECT t.model, t.stage, CAST(date_trunc('month', t.saved_at) AS DATE) AS month, count(*) AS calls,
       CAST(coalesce(sum(t.i), 0) AS BIGINT) AS input_tokens, CAST(coalesce(sum(t.c), 0) AS BIGINT) AS cached_tokens,
       CAST(coalesce(sum(t.o), 0) AS BIGINT) AS output_tokens,
       CASE WHEN bool_or(r.model IS NOT NULL) THEN CAST(coalesce(sum(CASE WHEN t.ok THEN
           coalesce(t.i, 0) * r.input_rate + coalesce(t.c, 0) * r.cached_rate + coalesce(t.o, 0) * r.output_rate
       END), 0) AS BIGINT) END AS cost_nano
FROM tokens t LEFT JOIN model_rates r ON t.model = r.model
GROUP BY ALL
