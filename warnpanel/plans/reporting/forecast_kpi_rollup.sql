SELECT CASE grouping(economy_id, area_id) WHEN 0 THEN 'area' WHEN 1 THEN 'economy' ELSE 'model' END
           AS level,
       model_name, economy_id, area_id, count(*) AS records,
       count(*) FILTER (target = 1) AS actual_recessions,
       count(*) FILTER (prediction = 1) AS predicted_recessions,
       avg(prob_recession) AS mean_probability
FROM usable
GROUP BY model_name, ROLLUP (economy_id, area_id)
