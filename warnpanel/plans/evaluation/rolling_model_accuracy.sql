WITH monthly AS (
    SELECT *, date_trunc('month', date)::DATE AS month_start FROM graded WHERE date IS NOT NULL
)
SELECT m.*, count(*) AS records, avg((prediction = target)::INT) AS accuracy,
       avg(prediction) FILTER (target = 1) AS hit_rate, avg((prob_recession - target) ** 2) AS brier
FROM (SELECT DISTINCT economy_id, model_name, month_start FROM monthly) m
JOIN monthly g USING (economy_id, model_name)
WHERE date_diff('month', g.month_start, m.month_start) BETWEEN 0 AND 11
GROUP BY ALL
