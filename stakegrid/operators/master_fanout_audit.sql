-- Per (company, year) group: firm rows, named controllers, and master rows produced.
WITH f AS (
    SELECT nullif(bvd_id_number, '') AS BVD_ID, year, count(*) AS firm_rows
    FROM firm_years GROUP BY ALL
), c AS (
    SELECT nullif(bvd_id_number, '') AS BVD_ID, year_of_control AS year, count(*) AS controllers
    FROM control_years WHERE Orbis_controlling_name <> '' GROUP BY ALL
)
SELECT f.BVD_ID, f.year, f.firm_rows, coalesce(c.controllers, 0) AS controllers,
       f.firm_rows * greatest(1, coalesce(c.controllers, 0)) AS master_rows
FROM f LEFT JOIN c ON f.BVD_ID IS NOT DISTINCT FROM c.BVD_ID AND f.year IS NOT DISTINCT FROM c.year
