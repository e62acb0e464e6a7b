SELECT u.economy_id, u.model_name,
       count(*) FILTER (f.recession IS NULL) AS unmatched,
       count(f.recession) FILTER (f.recession IS DISTINCT FROM u.target) AS changed_targets,
       count(*) FILTER (f.recession = 0 AND prediction = 0) AS tn,
       count(*) FILTER (f.recession = 0 AND prediction = 1) AS fp,
       count(*) FILTER (f.recession = 1 AND prediction = 0) AS fn,
       count(*) FILTER (f.recession = 1 AND prediction = 1) AS tp,
       avg((f.recession = prediction)::INT) AS accuracy
FROM usable u
LEFT JOIN current_flags f ON f.area_id = u.area_id AND f.date = (u.date + INTERVAL 3 MONTH)::DATE
WHERE u.date IS NOT NULL
GROUP BY ALL
