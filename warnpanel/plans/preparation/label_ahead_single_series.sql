SELECT row_number() OVER series AS row_no, event_id, flag, lead(flag, 3) OVER series AS target
FROM (SELECT ts, event_id, (event_type = 'error')::INT AS flag FROM events WHERE ts IS NOT NULL)
WINDOW series AS (ORDER BY ts, event_id, flag NULLS LAST)
QUALIFY target IS NOT NULL
