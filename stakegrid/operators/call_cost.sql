-- Exact nano-dollar cost of every stored call; null for bad bodies and unpriced models.
WITH parsed AS (
    SELECT log_id,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 1) AS BVD_ID,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 2) AS model,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 3) AS stage,
           CASE WHEN json_valid(body) THEN body END AS doc
    FROM response_log
    WHERE regexp_matches(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$')
), usage AS (
    SELECT *, json_type(doc, '$.response') = 'OBJECT' AS ok,
           TRY_CAST(json_extract(doc, '$.response.usage.input_tokens') AS BIGINT) AS i,
           TRY_CAST(json_extract(doc, '$.response.usage.cached_tokens') AS BIGINT) AS c,
           TRY_CAST(json_extract(doc, '$.response.usage.output_tokens') AS BIGINT) AS o
    FROM parsed
)
SELECT u.log_id, u.BVD_ID, u.model, u.stage,
       CASE WHEN coalesce(u.ok, false) THEN
           coalesce(u.i, 0) * r.input_rate + coalesce(u.c, 0) * r.cached_rate + coalesce(u.o, 0) * r.output_rate
       END AS cost_nano
FROM usage u LEFT JOIN model_rates r ON u.model = r.model
