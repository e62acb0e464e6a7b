SELECT row_id, area_id, sasdate,
       CASE WHEN sasdate IS NULL THEN 'no_date'
            WHEN lower(trim(sasdate, ' ')) = 'transform:' THEN 'transform'
            WHEN date IS NULL THEN 'bad_date'
            WHEN bool_or(rejected) THEN 'rejected_cells' END AS reason,
       coalesce(list(indicator_name ORDER BY column_no) FILTER (rejected), []) AS rejected_columns
FROM raw_cells
GROUP BY row_id, area_id, sasdate, date
HAVING reason IS NOT NULL
