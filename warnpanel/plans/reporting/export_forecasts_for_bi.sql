SELECT unnest(['standard', 'locale']) AS dialect, forecast_id, area_id, obs_date AS date,
       recession, target_recession_3m, prediction, prob_no_recession, prob_recession
FROM past_forecasts
WHERE model_name = 'Random Forest'
