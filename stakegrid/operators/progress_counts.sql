-- Per priced model: all companies, finished ones, saved research and structure replies, panel files.
WITH ids AS (
    SELECT DISTINCT bvd_id_number AS BVD_ID FROM firm_years WHERE bvd_id_number <> ''
), panels AS (
    SELECT DISTINCT file_name, regexp_extract(file_name, '^(.+)_([^_]+)_panel\.csv$', 1) AS BVD_ID,
           regexp_extract(file_name, '^(.+)_([^_]+)_panel\.csv$', 2) AS model
    FROM panel_files WHERE regexp_matches(file_name, '^(.+)_([^_]+)_panel\.csv$')
), replies AS (
    SELECT DISTINCT regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 1) AS BVD_ID,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 2) AS model,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 3) AS stage
    FROM response_log WHERE regexp_matches(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$')
)
SELECT m.model, (SELECT count(*) FROM ids) AS all_companies,
       (SELECT count(DISTINCT p.BVD_ID) FROM panels p JOIN ids USING (BVD_ID) WHERE p.model = m.model) AS done_companies,
       (SELECT count(*) FROM replies r JOIN ids USING (BVD_ID) WHERE r.model = m.model AND r.stage = 'websearch')
           AS research_saved,
       (SELECT count(*) FROM replies r JOIN ids USING (BVD_ID) WHERE r.model = m.model AND r.stage = 'json')
           AS structure_saved,
       (SELECT count(DISTINCT file_name) FROM panels p WHERE p.model = m.model) AS panel_files
FROM (SELECT DISTINCT model FROM model_rates) m
