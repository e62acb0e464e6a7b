WITH shares AS (
    SELECT indicator_name, split,
           count(*) FILTER (split = 'train') OVER up_to
               / nullif(count(*) FILTER (split = 'train') OVER whole, 0) AS train_share,
           count(*) FILTER (split = 'test') OVER up_to
               / nullif(count(*) FILTER (split = 'test') OVER whole, 0) AS test_share,
           finite NOT BETWEEN min(finite) FILTER (split = 'train') OVER whole
                          AND max(finite) FILTER (split = 'train') OVER whole AS outside
    FROM sample_values
    WHERE finite IS NOT NULL
    WINDOW whole AS (PARTITION BY column_no), up_to AS (PARTITION BY column_no ORDER BY finite)
)
SELECT indicator_name,
       count(*) FILTER (split = 'train') AS train_values,
       count(*) FILTER (split = 'test') AS test_values,
       max(abs(train_share - test_share)) AS distance,
       avg(outside::INT) FILTER (split = 'test') AS outside_share
FROM sample_names LEFT JOIN shares USING (indicator_name)
GROUP BY indicator_name
