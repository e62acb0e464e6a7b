WITH loads AS (
    SELECT *,
           unnest(if(received_at < TIMESTAMP '2025-01-01', ['first', 'final'], ['final'])) AS stage
    FROM (SELECT area_id, date, received_at, row_id FROM dated_rows
          UNION ALL BY NAME
          FROM typed_flags WHERE date IS NOT NULL AND recession IS NOT NULL)
),
months AS (
    SELECT stage, area_id, date,
           last(row_id ORDER BY received_at, row_id) FILTER (row_id IS NOT NULL) AS newest_row,
           last(recession ORDER BY received_at, flag_id) FILTER (flag_id IS NOT NULL) AS flag
    FROM loads
    GROUP BY ALL
),
panels AS (
    SELECT *, lead(flag, 3) OVER (PARTITION BY stage, area_id ORDER BY date) AS target
    FROM months
    WHERE newest_row IS NOT NULL AND flag IS NOT NULL
    QUALIFY target IS NOT NULL
)
SELECT area_id, date, f.newest_row AS row_id, f.flag AS recession, f.target AS target_recession_3m,
       CASE WHEN e.stage IS NULL THEN 'inserted'
            WHEN (e.newest_row, e.flag, e.target) = (f.newest_row, f.flag, f.target)
            THEN 'unchanged'
            ELSE 'updated' END AS change
FROM (FROM panels WHERE stage = 'final') f
LEFT JOIN (FROM panels WHERE stage = 'first') e USING (area_id, date)
