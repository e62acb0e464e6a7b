SELECT unnest(['parquet', 'csv']) AS file_format, *
FROM (SELECT title, count(sample_id) AS records, count(sample_id) - count(value) AS null_values,
             count(finite) AS finite_values, min(finite) AS min_value, max(finite) AS max_value,
             avg(finite) AS mean_value
      FROM sample_names
      JOIN indicator_catalog USING (indicator_name)
      LEFT JOIN sample_values USING (indicator_name)
      GROUP BY title)
