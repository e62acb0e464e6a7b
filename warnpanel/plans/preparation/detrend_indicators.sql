WITH codes AS (
    SELECT area_id, column_no, value AS code
    FROM raw_cells
    WHERE lower(trim(sasdate, ' ')) = 'transform:'
    QUALIFY rank() OVER (PARTITION BY area_id ORDER BY received_at DESC, row_id DESC) = 1
),
levels AS (
    SELECT area_id, date, row_id, column_no, finite AS x, ln(if(finite > 0, finite, NULL)) AS log_x
    FROM dated_cells SEMI JOIN current_rows USING (row_id)
    WHERE day(date) = 1
),
back_1 AS (
    SELECT area_id, (date + INTERVAL 1 MONTH)::DATE AS date, column_no, x AS x_1, log_x AS log_1
    FROM levels
),
back_2 AS (
    SELECT area_id, (date + INTERVAL 2 MONTH)::DATE AS date, column_no, x AS x_2, log_x AS log_2
    FROM levels
)
SELECT area_id, date, row_id,
       list(CASE code WHEN 2 THEN x - x_1
                      WHEN 3 THEN (x - x_1) - (x_1 - x_2)
                      WHEN 4 THEN log_x
                      WHEN 5 THEN log_x - log_1
                      WHEN 6 THEN log_x - 2 * log_1 + log_2
                      WHEN 7 THEN x / nullif(x_1, 0) - x_1 / nullif(x_2, 0)
                      ELSE x END ORDER BY column_no) AS indicators
FROM levels
LEFT JOIN back_1 USING (area_id, date, column_no)
LEFT JOIN back_2 USING (area_id, date, column_no)
LEFT JOIN codes USING (area_id, column_no)
GROUP BY ALL
