-- Newest save per (company, model, stage) of the reply log, by save time then log_id.
WITH parsed AS (
    SELECT log_id, saved_at,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 1) AS BVD_ID,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 2) AS model,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 3) AS stage
    FROM response_log
    WHERE regexp_matches(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$')
)
SELECT BVD_ID, model, stage, log_id, saved_at, attempts FROM (
    SELECT *, row_number() OVER (PARTITION BY BVD_ID, model, stage ORDER BY saved_at DESC, log_id DESC) AS rn,
           count(*) OVER (PARTITION BY BVD_ID, model, stage) AS attempts
    FROM parsed
) WHERE rn = 1
