SELECT export_id, source, count(*) FILTER (valid) AS records,
       count(*) FILTER (NOT valid) AS bad_lines,
       count(*) FILTER (valid AND numbers[3] = 1) AS actual_recessions,
       count(*) FILTER (valid AND numbers[4] = 1) AS predicted_recessions,
       avg(numbers[6]) FILTER (valid) AS mean_probability,
       count(*) FILTER (valid AND numbers[3] = 0 AND numbers[4] = 0) AS tn,
       count(*) FILTER (valid AND numbers[3] = 0 AND numbers[4] = 1) AS fp,
       count(*) FILTER (valid AND numbers[3] = 1 AND numbers[4] = 0) AS fn,
       count(*) FILTER (valid AND numbers[3] = 1 AND numbers[4] = 1) AS tp
FROM (SELECT DISTINCT export_id, source FROM export_kinds) LEFT JOIN export_lines USING (export_id)
GROUP BY ALL
