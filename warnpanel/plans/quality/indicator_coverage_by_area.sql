SELECT area_id, indicator_name,
       count(DISTINCT date) FILTER (finite IS NOT NULL) AS reported_dates,
       min(date) FILTER (finite IS NOT NULL) AS first_date,
       max(date) FILTER (finite IS NOT NULL) AS last_date,
       CASE WHEN reported_dates = 0 THEN 'empty'
            WHEN last_date < max(date) THEN 'stale'
            WHEN first_date > min(date) THEN 'late_start'
            WHEN reported_dates < count(DISTINCT date) THEN 'gaps'
            ELSE 'complete' END AS status
FROM dated_cells
GROUP BY area_id, indicator_name
