SELECT forecast_id, model_name, area_id, date, recession, target_recession_3m,
       prediction::INT AS prediction, printf('%.2f%%', abs(prob_recession) * 100) AS prob_recession
FROM usable
