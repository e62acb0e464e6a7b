SELECT economy_id, indicator_name,
       count(*) FILTER (missing) AS missing_cells,
       count(*) FILTER (rejected) AS rejected_cells,
       count(*) FILTER (NOT isfinite(value)) AS non_finite_cells,
       count(finite) AS finite_cells,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
       stddev_samp(finite) * (min(finite) < max(finite))::INT AS std_dev
FROM dated_cells
GROUP BY ALL
