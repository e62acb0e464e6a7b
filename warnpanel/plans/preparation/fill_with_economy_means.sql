SELECT row_id, economy_id, area_id, date,
       (count(mean) FILTER (finite IS NULL))::INT AS filled_cells,
       list(coalesce(finite, mean) ORDER BY column_no) AS indicators
FROM (SELECT *, avg(finite) OVER (PARTITION BY economy_id, column_no) AS mean FROM dated_cells)
GROUP BY ALL
