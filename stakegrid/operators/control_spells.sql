-- Runs of consecutive control years per (company, controller).
WITH y AS (
    SELECT DISTINCT bvd_id_number AS BVD_ID, controlling_bvd_id AS parent_BVD_ID, year_of_control AS year
    FROM control_years
    WHERE bvd_id_number <> '' AND controlling_bvd_id <> '' AND year_of_control IS NOT NULL
), g AS (
    SELECT *, year - row_number() OVER (PARTITION BY BVD_ID, parent_BVD_ID ORDER BY year) AS island FROM y
)
SELECT BVD_ID, parent_BVD_ID, min(year) AS from_year, max(year) AS to_year, count(*) AS years
FROM g GROUP BY BVD_ID, parent_BVD_ID, island
