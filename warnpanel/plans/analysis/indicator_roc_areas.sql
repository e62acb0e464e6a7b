WITH ranked AS (
    SELECT indicator_name, target_recession_3m AS target,
           rank() OVER (PARTITION BY column_no ORDER BY finite)
               + (count(*) OVER (PARTITION BY column_no, finite) - 1) / 2 AS mid_rank
    FROM sample_values
    WHERE finite IS NOT NULL
)
SELECT indicator_name,
       count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
       (sum(mid_rank * target) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc,
       greatest(auc, 1 - auc) AS strength
FROM sample_names LEFT JOIN ranked USING (indicator_name)
GROUP BY indicator_name
