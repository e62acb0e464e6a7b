SELECT row_id, economy_id, area_id, date, list(value ORDER BY column_no) AS indicators
FROM dated_cells
GROUP BY ALL
