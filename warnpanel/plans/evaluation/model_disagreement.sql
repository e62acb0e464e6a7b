SELECT area_id, date,
       CASE WHEN f.prediction IS NULL THEN 'forest_missing'
            WHEN l.prediction IS NULL THEN 'logistic_missing'
            WHEN f.prediction = 1 THEN 'forest_alarm'
            ELSE 'logistic_alarm' END AS kind,
       f.prob_recession AS forest_probability, l.prob_recession AS logistic_probability
FROM (FROM current_forecasts WHERE model_name = 'Random Forest') f
FULL JOIN (FROM current_forecasts WHERE model_name = 'Logistic Regression') l USING (area_id, date)
WHERE f.prediction IS DISTINCT FROM l.prediction
