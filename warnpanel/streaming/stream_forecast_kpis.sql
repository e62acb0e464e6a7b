SELECT economy_id, model_name, count(*) AS records,
       sum(target)::BIGINT AS actual_recessions, sum(prediction)::BIGINT AS predicted_recessions,
       avg(prob_recession) AS mean_probability,
       count(*) FILTER (target = 0 AND prediction = 0) AS tn,
       count(*) FILTER (target = 0 AND prediction = 1) AS fp,
       count(*) FILTER (target = 1 AND prediction = 0) AS fn,
       count(*) FILTER (target = 1 AND prediction = 1) AS tp,
       avg((target = prediction)::INT) AS accuracy
FROM graded
GROUP BY ALL
