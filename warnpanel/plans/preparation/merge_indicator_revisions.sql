WITH winners AS (
    FROM readable_revisions JOIN raw_names USING (indicator_name)
    QUALIFY row_number() OVER (PARTITION BY area_id, date, column_no
                               ORDER BY published_at DESC, revision_id DESC) = 1
),
cells AS (
    SELECT area_id, date, row_id, received_at,
           unnest((SELECT list(column_no) FROM raw_names)) AS column_no
    FROM current_rows FULL JOIN (SELECT DISTINCT area_id, date FROM winners) USING (area_id, date)
),
merged AS (
    SELECT c.*, w.revision_id IS NOT NULL
                AND (c.row_id IS NULL OR w.published_at > c.received_at) AS revised,
           if(revised, w.value, d.value) AS cell
    FROM cells c
    LEFT JOIN winners w USING (area_id, date, column_no)
    LEFT JOIN dated_cells d ON d.row_id = c.row_id AND d.column_no = c.column_no
)
SELECT area_id, date, row_id, (count(*) FILTER (revised))::INT AS revised_cells,
       list(cell ORDER BY column_no) AS indicators
FROM merged
GROUP BY ALL
