SELECT sample_id, list(coalesce(value, 'nan'::DOUBLE) ORDER BY column_no) AS features,
       (count(*) FILTER (value IS NULL OR isnan(value)))::INT AS nan_features, target_recession_3m
FROM sample_values
GROUP BY ALL
