-- Valid refresh requests per (company, model): earliest stage to redo and the latest request time.
WITH req AS (
    SELECT bvd_id AS BVD_ID, coalesce(model, 'gpt-5') AS model,
           lower(regexp_replace(from_stage, '^\s+|\s+$', '', 'g')) AS stage, requested_at
    FROM refresh_requests
), valid AS (
    SELECT * FROM req
    WHERE stage IN ('websearch', 'json', 'format')
      AND BVD_ID IN (SELECT bvd_id_number FROM firm_years WHERE bvd_id_number <> '')
), grouped AS (
    SELECT BVD_ID, model,
           min(CASE stage WHEN 'websearch' THEN 0 WHEN 'json' THEN 1 ELSE 2 END) AS o,
           max(requested_at) AS last_requested_at
    FROM valid GROUP BY BVD_ID, model
)
SELECT BVD_ID, model, CASE o WHEN 0 THEN 'websearch' WHEN 1 THEN 'json' ELSE 'format' END AS stage,
       o = 0 AS redo_research, o <= 1 AS redo_structure, true AS redo_format, last_requested_at
FROM grouped
