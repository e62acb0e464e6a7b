SELECT economy_id, date_trunc('week', received_at)::DATE AS week_start,
       count(DISTINCT row_id) AS records,
       count(DISTINCT row_id) FILTER (date IS NULL) AS undated_rows,
       count(DISTINCT row_id) FILTER (received_at::DATE - date > 90) AS late_rows,
       count(date) FILTER (missing) AS missing_cells,
       count(date) FILTER (rejected) AS rejected_cells
FROM raw_cells
GROUP BY ALL
