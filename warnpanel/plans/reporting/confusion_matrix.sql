SELECT economy_id, model_name, actual,
       count(*) FILTER (target = actual AND prediction = 0) AS predicted_0,
       count(*) FILTER (target = actual AND prediction = 1) AS predicted_1
FROM (SELECT *, unnest([0, 1]) AS actual FROM graded)
GROUP BY ALL
