SELECT flag_id, area_id, date, recession,
       CASE WHEN date IS NULL THEN 'bad_date'
            WHEN recession IS NULL THEN 'bad_flag'
            WHEN flag_id IN (SELECT flag_id FROM current_flags) THEN 'current'
            ELSE 'superseded' END AS status
FROM typed_flags
