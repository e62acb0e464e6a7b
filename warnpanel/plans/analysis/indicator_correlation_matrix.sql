WITH both_finite AS (
    SELECT a.column_no AS no_a, b.column_no AS no_b, count(*) AS pairs,
           CASE WHEN min(a.finite) < max(a.finite) AND min(b.finite) < max(b.finite)
                THEN corr(a.finite, b.finite) END AS correlation
    FROM sample_values a JOIN sample_values b USING (sample_id)
    WHERE a.column_no < b.column_no AND a.finite IS NOT NULL AND b.finite IS NOT NULL
    GROUP BY ALL
)
SELECT a.indicator_name AS indicator_a, b.indicator_name AS indicator_b,
       coalesce(pairs, 0) AS pairs, correlation
FROM sample_names a
JOIN sample_names b ON a.column_no < b.column_no
LEFT JOIN both_finite ON no_a = a.column_no AND no_b = b.column_no
