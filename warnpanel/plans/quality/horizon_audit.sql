SELECT p.row_id, p.flag_id, p.area_id, p.date, p.target_date,
       date_diff('month', p.date, p.target_date)::INT AS months_ahead,
       p.target_recession_3m AS row_target, f.recession AS calendar_target
FROM labelled_pairs p
LEFT JOIN current_flags f ON f.area_id = p.area_id AND f.date = (p.date + INTERVAL 3 MONTH)::DATE
WHERE p.target_date <> (p.date + INTERVAL 3 MONTH)::DATE
