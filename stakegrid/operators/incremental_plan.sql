-- Every pending company for gpt-5 with the calls it still needs and the run's counts.
WITH ids AS (
    SELECT DISTINCT bvd_id_number AS BVD_ID FROM firm_years WHERE bvd_id_number <> ''
), replies AS (
    SELECT regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 1) AS BVD_ID,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 2) AS model,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 3) AS stage
    FROM response_log WHERE regexp_matches(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$')
), flags AS (
    SELECT i.BVD_ID, (i.BVD_ID || '_gpt-5_panel.csv') IN (SELECT file_name FROM panel_files) AS done,
           EXISTS (SELECT 1 FROM replies r WHERE r.BVD_ID = i.BVD_ID AND r.model = 'gpt-5' AND r.stage = 'websearch') AS r,
           EXISTS (SELECT 1 FROM replies r WHERE r.BVD_ID = i.BVD_ID AND r.model = 'gpt-5' AND r.stage = 'json') AS s
    FROM ids i
)
SELECT BVD_ID, 'gpt-5' AS model, NOT r AS needs_research, NOT s AS needs_structure,
       (SELECT count(*) FROM flags WHERE done) AS done_count, (SELECT count(*) FROM flags) AS all_count
FROM flags WHERE NOT done
