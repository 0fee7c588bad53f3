-- Typed envelope fields of every reply file whose name parses.
WITH parsed AS (
    SELECT log_id, saved_at,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 1) AS BVD_ID,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 2) AS model,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 3) AS stage,
           CASE WHEN json_valid(body) THEN body END AS doc
    FROM response_log
    WHERE regexp_matches(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$')
), checked AS (
    SELECT *, coalesce(json_type(doc, '$.response') = 'OBJECT', false) AS ok FROM parsed
)
SELECT log_id, BVD_ID, model, stage, saved_at, ok,
       CASE WHEN ok THEN json_extract_string(doc, '$.response.status') END AS status,
       CASE WHEN ok THEN TRY_CAST(json_extract(doc, '$.response.created_at') AS BIGINT) END AS created_at,
       CASE WHEN ok THEN TRY_CAST(json_extract(doc, '$.response.usage.input_tokens') AS BIGINT) END AS input_tokens,
       CASE WHEN ok THEN TRY_CAST(json_extract(doc, '$.response.usage.cached_tokens') AS BIGINT) END AS cached_tokens,
       CASE WHEN ok THEN TRY_CAST(json_extract(doc, '$.response.usage.output_tokens') AS BIGINT) END AS output_tokens,
       TRY_CAST(json_extract_string(doc, '$.timestamp') AS TIMESTAMP) AS envelope_ts
FROM checked
