WITH filled AS (
    SELECT p.*, column_no,
           if(value IS NULL OR isnan(value),
              avg(value) OVER (PARTITION BY column_no), value) AS cell
    FROM labelled_pairs p JOIN dated_cells USING (row_id)
)
SELECT row_id, flag_id, economy_id, area_id, date, list(cell ORDER BY column_no) AS indicators,
       recession, target_recession_3m
FROM filled
GROUP BY ALL
