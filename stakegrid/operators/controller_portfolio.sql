-- Distinct companies per controller and year, dense-ranked within the year.
WITH c AS (
    SELECT controlling_bvd_id AS parent_BVD_ID, year_of_control AS year, count(DISTINCT bvd_id_number) AS companies
    FROM control_years
    WHERE controlling_bvd_id <> '' AND bvd_id_number <> '' AND year_of_control IS NOT NULL
    GROUP BY ALL
)
SELECT parent_BVD_ID, year, companies, dense_rank() OVER (PARTITION BY year ORDER BY companies DESC) AS year_rank
FROM c
