SELECT r.row_id, r.area_id, r.date, r.target_date, f.flag_id, f.recession AS target_recession_3m
FROM (SELECT *, (date + INTERVAL 3 MONTH)::DATE AS target_date FROM dated_rows) r
LEFT JOIN current_flags f ON f.area_id = r.area_id AND f.date = r.target_date
