WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY prob_recession)
              + (count(*) OVER (PARTITION BY model_name, prob_recession) - 1) / 2 AS mid_rank
    FROM graded
),
overall AS (
    SELECT model_name, count(*) AS records,
           (sum(mid_rank * target) - sum(target) * (sum(target) + 1) / 2)
               / nullif(sum(target) * sum(1 - target), 0) AS auc,
           avg((prediction = target)::INT) AS accuracy
    FROM ranked
    GROUP BY model_name
),
classes AS (
    SELECT model_name, count(*) FILTER (target = class) AS actual,
           coalesce(avg((target = class)::INT) FILTER (prediction = class), 0) AS p,
           coalesce(avg((prediction = class)::INT) FILTER (target = class), 0) AS r
    FROM (SELECT *, unnest([0, 1]) AS class FROM graded)
    GROUP BY model_name, class
)
SELECT overall.*, sum(actual * p) / sum(actual) AS precision,
       sum(actual * r) / sum(actual) AS recall,
       sum(actual * coalesce(2 * p * r / nullif(p + r, 0), 0)) / sum(actual) AS f1
FROM overall JOIN classes USING (model_name)
GROUP BY ALL
