-- Text at output[1].content[0].text of the newest save of every (company, model, stage).
WITH parsed AS (
    SELECT log_id, saved_at, body,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 1) AS BVD_ID,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 2) AS model,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 3) AS stage
    FROM response_log
    WHERE regexp_matches(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$')
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY BVD_ID, model, stage ORDER BY saved_at DESC, log_id DESC) AS rn
        FROM parsed) WHERE rn = 1
)
SELECT BVD_ID, model, stage, log_id,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.response.output[1].content[0].text') END AS text
FROM latest
