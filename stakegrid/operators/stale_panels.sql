-- Current panel files written before their company's newest structured reply was saved.
WITH panels AS (
    SELECT regexp_extract(file_name, '^([^_]+)_([^_]+)_panel\.csv$', 1) AS BVD_ID,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_panel\.csv$', 2) AS model, written_at,
           row_number() OVER (PARTITION BY file_name ORDER BY written_at DESC, file_id DESC) AS rn
    FROM panel_files WHERE regexp_matches(file_name, '^([^_]+)_([^_]+)_panel\.csv$')
), replies AS (
    SELECT regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 1) AS BVD_ID,
           regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 2) AS model,
           max(saved_at) AS reply_saved_at
    FROM response_log
    WHERE regexp_matches(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$')
      AND regexp_extract(file_name, '^([^_]+)_([^_]+)_(websearch|json)\.json$', 3) = 'json'
    GROUP BY ALL
)
SELECT p.BVD_ID, p.model, p.written_at AS panel_written_at, r.reply_saved_at
FROM panels p JOIN replies r USING (BVD_ID, model)
WHERE p.rn = 1 AND r.reply_saved_at > p.written_at
