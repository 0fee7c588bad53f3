-- The first ten unfinished companies for gpt-5 in binary ID order, ranked.
WITH pending AS (
    SELECT DISTINCT bvd_id_number AS BVD_ID FROM firm_years
    WHERE bvd_id_number <> ''
      AND bvd_id_number || '_gpt-5_panel.csv' NOT IN (SELECT file_name FROM panel_files)
)
SELECT BVD_ID, row_number() OVER (ORDER BY BVD_ID COLLATE "C") AS rank
FROM pending ORDER BY BVD_ID COLLATE "C" LIMIT 10
