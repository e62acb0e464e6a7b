SELECT indicator_name,
       count(finite) FILTER (target_recession_3m = 0) AS count_0,
       count(finite) FILTER (target_recession_3m = 1) AS count_1,
       avg(finite) FILTER (target_recession_3m = 0) AS mean_0,
       avg(finite) FILTER (target_recession_3m = 1) AS mean_1,
       CASE WHEN bool_or(finite > class_min)
            THEN (mean_1 - mean_0) / sqrt(sum((finite - class_mean) ** 2)
                                          / greatest(count(finite) - 2, 1)) END AS effect_size
FROM (SELECT *, avg(finite) OVER same_class AS class_mean, min(finite) OVER same_class AS class_min
      FROM sample_names LEFT JOIN sample_values USING (column_no, indicator_name)
      WINDOW same_class AS (PARTITION BY column_no, target_recession_3m))
GROUP BY indicator_name
