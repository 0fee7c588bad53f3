-- Export order of the master table as 1-based positions.
WITH m AS (
    SELECT f.src_row AS firm_src_row, c.src_row AS control_src_row, nullif(f.bvd_id_number, '') AS BVD_ID, f.year
    FROM firm_years f
    LEFT JOIN (SELECT * FROM control_years WHERE Orbis_controlling_name <> '') c
      ON nullif(f.bvd_id_number, '') IS NOT DISTINCT FROM nullif(c.bvd_id_number, '')
     AND f.year IS NOT DISTINCT FROM c.year_of_control
)
SELECT row_number() OVER (ORDER BY BVD_ID ASC NULLS LAST, year ASC NULLS LAST, firm_src_row,
                                   control_src_row ASC NULLS FIRST) AS pos,
       firm_src_row, control_src_row, BVD_ID, year
FROM m
