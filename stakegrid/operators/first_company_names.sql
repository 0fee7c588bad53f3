-- Each company's names from its first row by (year null last, year, src_row), nulls kept.
SELECT BVD_ID, company_name, company_international_name FROM (
    SELECT bvd_id_number AS BVD_ID, nullif(CompanyName, '') AS company_name,
           nullif(name_internat, '') AS company_international_name,
           row_number() OVER (PARTITION BY bvd_id_number ORDER BY year ASC NULLS LAST, src_row) AS rn
    FROM firm_years WHERE nullif(bvd_id_number, '') IS NOT NULL
) WHERE rn = 1
