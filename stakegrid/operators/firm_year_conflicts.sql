-- Company-years listed more than once: rows, distinct names, exact repeats ignoring src_row.
SELECT bvd_id_number AS BVD_ID, year, count(*) AS rows, count(DISTINCT CompanyName) AS distinct_names,
       count(*) - count(DISTINCT (bvd_id_number, old_bvdidnumber, CompanyCode, year, CompanyName, name_internat,
                                  type_of_entity, size_category, listed_delisted_unlisted)) AS repeats
FROM firm_years
WHERE bvd_id_number <> '' AND year IS NOT NULL
GROUP BY bvd_id_number, year
HAVING count(*) >= 2
