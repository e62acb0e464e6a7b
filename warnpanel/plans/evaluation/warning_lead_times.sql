SELECT onset.area_id, onset.date AS onset_date, f.model_name, count(*) AS forecasts,
       count(*) FILTER (prediction = 1) AS alarms,
       date_diff('month', min(f.date) FILTER (prediction = 1), onset.date)::INT AS lead_months
FROM current_flags onset
JOIN current_flags calm
    ON calm.area_id = onset.area_id AND calm.date = (onset.date - INTERVAL 1 MONTH)::DATE
JOIN current_forecasts f ON f.area_id = onset.area_id
WHERE day(onset.date) = 1 AND onset.recession = 1 AND calm.recession = 0
  AND day(f.date) = 1 AND date_diff('month', f.date, onset.date) BETWEEN 1 AND 6
GROUP BY onset.area_id, onset.date, f.model_name
