-- Reply groups of unknown companies, and structured replies without a research reply.
WITH parsed AS (
    SELECT regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 1) AS BVD_ID, regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 2) AS model,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 3) AS stage
    FROM response_log WHERE regexp_matches(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$')
), groups AS (
    SELECT BVD_ID, model, stage, count(*) AS files FROM parsed GROUP BY ALL
), judged AS (
    SELECT g.*,
           CASE WHEN NOT EXISTS (SELECT 1 FROM firm_years f WHERE f.bvd_id_number = g.BVD_ID AND f.bvd_id_number <> '')
                THEN 'unknown_company'
                WHEN g.stage = 'json' AND NOT EXISTS (SELECT 1 FROM groups r WHERE r.BVD_ID = g.BVD_ID
                                                      AND r.model = g.model AND r.stage = 'websearch')
                THEN 'no_research' END AS reason
    FROM groups g
)
SELECT BVD_ID, model, stage, reason, files FROM judged WHERE reason IS NOT NULL
