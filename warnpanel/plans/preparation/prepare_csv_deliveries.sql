WITH pairs AS (
    SELECT i.delivery_id, i.line_no, i.area_id, i.date, l.recession,
           row_number() OVER series AS row_no,
           lead(l.recession, 3) OVER series AS target_recession_3m
    FROM delivery_lines i
    JOIN (SELECT *, CASE trim(fields[2], ' ') WHEN '0' THEN 0 WHEN '1' THEN 1 END AS recession
          FROM delivery_lines) l USING (delivery_id, date)
    WHERE i.file = 'indicator_csv' AND l.file = 'label_csv'
    WINDOW series AS (PARTITION BY i.delivery_id ORDER BY i.date, i.line_no, l.line_no)
    QUALIFY target_recession_3m IS NOT NULL
),
filled AS (
    SELECT p.*, field_no,
           if(value IS NULL OR isnan(value),
              avg(value) OVER (PARTITION BY delivery_id, field_no), value) AS cell
    FROM pairs p LEFT JOIN delivery_cells USING (delivery_id, line_no)
)
SELECT delivery_id, row_no, area_id, date,
       coalesce(list(cell ORDER BY field_no) FILTER (field_no IS NOT NULL), []) AS indicators,
       recession, target_recession_3m
FROM filled
GROUP BY ALL
