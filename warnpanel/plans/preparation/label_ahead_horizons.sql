SELECT area_id, date, recession,
       lead(recession, 1) OVER series AS target_1,
       lead(recession, 3) OVER series AS target_3,
       lead(recession, 6) OVER series AS target_6,
       lead(recession, 12) OVER series AS target_12
FROM current_flags
WINDOW series AS (PARTITION BY area_id ORDER BY date)
