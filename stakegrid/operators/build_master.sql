-- Firm rows left-joined to named controllers on (company, year), null matching null.
WITH f AS (
    SELECT src_row AS firm_src_row, nullif(bvd_id_number, '') AS BVD_ID, year,
           nullif(CompanyName, '') AS company_name, nullif(name_internat, '') AS company_international_name,
           nullif(type_of_entity, '') AS type_of_entity, nullif(listed_delisted_unlisted, '') AS category_public
    FROM firm_years
), c AS (
    SELECT src_row AS control_src_row, nullif(bvd_id_number, '') AS BVD_ID,
           nullif(controlling_bvd_id, '') AS parent_BVD_ID, year_of_control AS year,
           nullif(Orbis_controlling_name, '') AS parent_company_name_orbis,
           nullif(controlling_firm_name, '') AS parent_company_name,
           start_year AS parent_company_start_year_ownership, end_year AS parent_company_end_year_ownership
    FROM control_years
    WHERE Orbis_controlling_name <> ''
)
SELECT f.firm_src_row, c.control_src_row, f.BVD_ID, f.year, f.company_name, f.company_international_name,
       f.type_of_entity, f.category_public, c.parent_BVD_ID, c.parent_company_name_orbis, c.parent_company_name,
       c.parent_company_start_year_ownership, c.parent_company_end_year_ownership
FROM f LEFT JOIN c ON f.BVD_ID IS NOT DISTINCT FROM c.BVD_ID AND f.year IS NOT DISTINCT FROM c.year
