SELECT model_name, target_recession_3m, prediction, count(*) AS records
FROM past_forecasts
GROUP BY ALL
