-- Newest replies whose request would be another today, with the reasons.
WITH parsed AS (
    SELECT *, regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', ['id', 'model', 'stage']) AS f
    FROM response_log WHERE regexp_matches(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$')
), latest AS (
    SELECT f.id AS BVD_ID, f.model AS model, f.stage AS stage, arg_max(log_id, (saved_at, log_id)) AS log_id
    FROM parsed GROUP BY ALL
), calls AS (
    SELECT log_id, arg_max(struct_pack(prompt_hash, company_name, company_international_name, research_log_id), call_id) AS c
    FROM call_log WHERE log_id IS NOT NULL GROUP BY log_id
), today AS (
    SELECT stage, arg_max(prompt_hash, (called_at, call_id)) AS instructions FROM call_log GROUP BY stage
), names AS (
    SELECT bvd_id_number AS BVD_ID, CompanyName AS name, name_internat AS other FROM firm_years WHERE bvd_id_number != ''
    QUALIFY row_number() OVER (PARTITION BY bvd_id_number ORDER BY year NULLS LAST, src_row) = 1
), judged AS (
    SELECT l.BVD_ID, l.model, l.stage, l.log_id, list_filter([
        CASE WHEN c.log_id IS NOT NULL AND c.c.prompt_hash IS DISTINCT FROM t.instructions THEN 'instructions' END,
        CASE WHEN c.log_id IS NOT NULL AND l.stage = 'websearch' AND n.BVD_ID IS NOT NULL
              AND (coalesce(c.c.company_name, '') != coalesce(n.name, '')
                   OR coalesce(c.c.company_international_name, '') != coalesce(n.other, '')) THEN 'names' END,
        CASE WHEN c.log_id IS NOT NULL AND l.stage = 'json' AND c.c.research_log_id IS DISTINCT FROM r.log_id THEN 'research' END,
        CASE WHEN c.log_id IS NULL THEN 'unlogged' END], lambda x: x IS NOT NULL) AS reasons
    FROM latest l LEFT JOIN calls c USING (log_id) LEFT JOIN today t ON t.stage = l.stage
    LEFT JOIN names n ON n.BVD_ID = l.BVD_ID
    LEFT JOIN latest r ON r.BVD_ID = l.BVD_ID AND r.model = l.model AND r.stage = 'websearch'
)
SELECT BVD_ID, model, stage, log_id, reasons FROM judged WHERE len(reasons) > 0
