-- Distinct (name, ID) pairs of the name file per list, with first row and occurrences.
WITH pairs AS (
    SELECT 'company' AS list, nullif(CompanyName, '') AS name, nullif(bvd_id_number, '') AS id, src_row
    FROM ownership_names
    UNION ALL
    SELECT 'controller', nullif(Orbis_controlling_name, ''), nullif(controlling_bvd_id, ''), src_row
    FROM ownership_names
)
SELECT list, name, id, min(src_row) AS first_src_row, count(*) AS occurrences
FROM pairs WHERE name IS NOT NULL AND id IS NOT NULL GROUP BY list, name, id
