SELECT model_name, area_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS months,
       max(prob_recession) AS peak_probability,
       CASE WHEN count(*) FILTER (target = 1) > 0 THEN 'hit'
            WHEN count(*) FILTER (target = 0) = count(*) THEN 'false_alarm'
            ELSE 'unknown' END AS outcome
FROM (SELECT *, year(date) * 12 + month(date)
                - row_number() OVER (PARTITION BY model_name, area_id ORDER BY date) AS run
      FROM current_forecasts
      WHERE day(date) = 1 AND prediction = 1)
GROUP BY model_name, area_id, run
