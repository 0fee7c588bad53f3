-- Years in which a company's set of registered controllers differs from its previous present year.
WITH sets AS (
    SELECT bvd_id_number AS BVD_ID, year_of_control AS year,
           list_sort(list_distinct(coalesce(list(controlling_bvd_id) FILTER (WHERE controlling_bvd_id <> ''),
                                             []::VARCHAR[]))) AS ids
    FROM control_years
    WHERE bvd_id_number <> '' AND year_of_control IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT *, lag(year) OVER w AS prev_year, lag(ids) OVER w AS prev_ids
    FROM sets WINDOW w AS (PARTITION BY BVD_ID ORDER BY year)
)
SELECT BVD_ID, year, prev_year,
       list_sort(list_filter(ids, lambda x: NOT list_contains(prev_ids, x))) AS added,
       list_sort(list_filter(prev_ids, lambda x: NOT list_contains(ids, x))) AS removed
FROM paired
WHERE prev_year IS NOT NULL AND ids <> prev_ids
