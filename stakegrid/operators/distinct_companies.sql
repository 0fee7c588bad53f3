-- Distinct non-empty company IDs of the firm register with row count and year span.
SELECT bvd_id_number AS BVD_ID, count(*) AS rows, min(year) AS first_year, max(year) AS last_year
FROM firm_years
WHERE bvd_id_number IS NOT NULL AND bvd_id_number <> ''
GROUP BY bvd_id_number
