WITH due AS (
    SELECT DISTINCT r.area_id, r.date, (r.date + INTERVAL 2 MONTH)::DATE AS as_of,
           f.recession AS target_recession_3m
    FROM dated_rows r
    JOIN current_flags f ON f.area_id = r.area_id AND f.date = r.date + INTERVAL 3 MONTH
), versions AS (
    SELECT *, lead(since) OVER (PARTITION BY area_id, cell_date, column_no
                                ORDER BY since, is_row, id) AS until
    FROM (SELECT area_id, date AS cell_date, column_no, received_at AS since, true AS is_row,
                 row_id AS id, value
          FROM dated_cells
          UNION ALL
          SELECT area_id, date, column_no, published_at, false, revision_id, value
          FROM readable_revisions JOIN raw_names USING (indicator_name))
), newest AS (
    SELECT area_id, date, column_no, arg_max(value, cell_date) AS value, max(cell_date) AS cell_date
    FROM due JOIN versions USING (area_id)
    WHERE cell_date <= date AND since < as_of AND coalesce(until >= as_of, true) AND isfinite(value)
    GROUP BY area_id, date, column_no
)
SELECT area_id, date, as_of, list(value ORDER BY column_no) AS indicators,
       count(*) FILTER (cell_date < date)::INT AS carried_cells, target_recession_3m
FROM (FROM due, raw_names) LEFT JOIN newest USING (area_id, date, column_no)
GROUP BY area_id, date, as_of, target_recession_3m
