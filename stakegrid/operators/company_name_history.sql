-- Spells of unchanged legal name per company over its register years.
WITH y AS (
    SELECT BVD_ID, year, name FROM (
        SELECT bvd_id_number AS BVD_ID, year, CompanyName AS name,
               row_number() OVER (PARTITION BY bvd_id_number, year ORDER BY src_row) AS rn
        FROM firm_years WHERE bvd_id_number <> '' AND year IS NOT NULL AND CompanyName <> ''
    ) WHERE rn = 1
), f AS (
    SELECT *, CASE WHEN lag(name) OVER (PARTITION BY BVD_ID ORDER BY year) IS DISTINCT FROM name
                   THEN 1 ELSE 0 END AS new_spell
    FROM y
), s AS (
    SELECT *, sum(new_spell) OVER (PARTITION BY BVD_ID ORDER BY year) AS spell_no FROM f
)
SELECT BVD_ID, spell_no, min(name) AS name, min(year) AS from_year, max(year) AS to_year, count(*) AS years
FROM s GROUP BY BVD_ID, spell_no
