SELECT r.area_id, r.date, r.row_id, r.economy_id, r.received_at, r.versions,
       list(value ORDER BY column_no) AS indicators
FROM current_rows r JOIN dated_cells USING (row_id)
GROUP BY ALL
