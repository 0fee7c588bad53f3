-- The firm register with exactly-empty strings as null.
SELECT src_row, nullif(bvd_id_number, '') AS bvd_id_number, nullif(old_bvdidnumber, '') AS old_bvdidnumber,
       CompanyCode, year, nullif(CompanyName, '') AS CompanyName, nullif(name_internat, '') AS name_internat,
       nullif(type_of_entity, '') AS type_of_entity, nullif(size_category, '') AS size_category,
       nullif(listed_delisted_unlisted, '') AS listed_delisted_unlisted
FROM firm_years
