WITH splits AS (
    SELECT row_id,
           if(row_number() OVER (ORDER BY date, row_id) <= count(*) OVER () * 4 // 5,
              'train', 'test') AS split
    FROM dated_rows
),
cells AS (
    SELECT *, avg(finite) FILTER (split = 'train') OVER (PARTITION BY column_no) AS mean
    FROM dated_cells JOIN splits USING (row_id)
)
SELECT row_id, area_id, date, split, list(coalesce(finite, mean) ORDER BY column_no) AS indicators
FROM cells
GROUP BY ALL
