SELECT economy_id, model_name, date, count(*) AS areas, count(*) FILTER (prediction = 1) AS alarms,
       avg(prob_recession) AS mean_probability, median(prob_recession) AS median_probability,
       max(prob_recession) AS max_probability
FROM current_forecasts
GROUP BY ALL
