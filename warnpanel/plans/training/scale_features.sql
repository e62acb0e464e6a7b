WITH factors AS (
    SELECT column_no,
           CASE WHEN count(finite) < count(*) THEN 'nan'::DOUBLE
                WHEN count(DISTINCT finite) > 1 THEN 1 / stddev_samp(finite) END AS factor
    FROM sample_values
    WHERE split = 'train'
    GROUP BY column_no
)
SELECT sample_id, split,
       list(coalesce(value, 'nan'::DOUBLE) * coalesce(factor, 0) ORDER BY column_no) AS features
FROM sample_values LEFT JOIN factors USING (column_no)
GROUP BY ALL
