-- Reply files saved two or more times, with first and last save and attempts that carry no text.
WITH parsed AS (
    SELECT regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 1) AS BVD_ID,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 2) AS model,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 3) AS stage,
           saved_at,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.response.output[*].content[0].text') END AS texts
    FROM response_log
    WHERE regexp_matches(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$')
)
SELECT BVD_ID, model, stage, count(*) AS attempts, min(saved_at) AS first_saved, max(saved_at) AS last_saved,
       count(*) FILTER (WHERE texts IS NULL OR len(texts) = 0 OR json_type(texts[1]) = 'NULL') AS empty_attempts
FROM parsed
GROUP BY BVD_ID, model, stage
HAVING count(*) >= 2
