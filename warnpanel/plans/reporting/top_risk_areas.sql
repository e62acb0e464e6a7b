SELECT f.economy_id, f.date,
       (row_number() OVER (PARTITION BY f.economy_id, f.date
                           ORDER BY f.prob_recession DESC, f.area_id))::INT AS place,
       f.area_id, f.prob_recession, earlier.prob_recession AS previous_probability
FROM current_forecasts f
LEFT JOIN current_forecasts earlier
    ON earlier.model_name = f.model_name AND earlier.area_id = f.area_id
   AND earlier.date = (f.date - INTERVAL 1 MONTH)::DATE
WHERE f.model_name = 'Random Forest'
QUALIFY place <= 10
