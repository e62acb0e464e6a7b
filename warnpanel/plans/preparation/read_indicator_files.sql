SELECT delivery_id, line_no, field_no, area_id, date, title, indicator_name, value
FROM delivery_cells LEFT JOIN indicator_catalog USING (title)
