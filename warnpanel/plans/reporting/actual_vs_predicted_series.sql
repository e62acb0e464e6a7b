SELECT forecast_id, unnest(['Recesión real', 'Predicción del modelo']) AS variable,
       model_name, area_id, date, unnest([target, prediction::INT]) AS value
FROM graded
WHERE date IS NOT NULL
