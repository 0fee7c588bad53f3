-- 'start - end' label of each control row; a missing year is 0 and '0 - 0' is empty.
SELECT src_row, CASE WHEN label = '0 - 0' THEN '' ELSE label END AS label
FROM (SELECT src_row, concat(coalesce(start_year, 0), ' - ', coalesce(end_year, 0)) AS label FROM control_years)
