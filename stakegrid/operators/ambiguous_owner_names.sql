-- Names of the name file with two or more distinct IDs, and the ID the dictionary picks.
WITH pairs AS (
    SELECT 'company' AS list, nullif(CompanyName, '') AS name, nullif(bvd_id_number, '') AS id, src_row
    FROM ownership_names
    UNION ALL
    SELECT 'controller', nullif(Orbis_controlling_name, ''), nullif(controlling_bvd_id, ''), src_row
    FROM ownership_names
), firsts AS (
    SELECT list, name, id, min(src_row) AS first_src_row
    FROM pairs WHERE name IS NOT NULL AND id IS NOT NULL GROUP BY list, name, id
), chosen AS (
    SELECT name, id AS chosen FROM (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY (list = 'controller') DESC, first_src_row DESC) AS rn
        FROM firsts) WHERE rn = 1
), ids AS (
    SELECT name, list_sort(list_distinct(list(id))) AS ids FROM firsts GROUP BY name
)
SELECT ids.name, ids.ids, chosen.chosen FROM ids JOIN chosen USING (name) WHERE len(ids.ids) >= 2
