WITH tested AS (
    SELECT *, (prediction IN (0, 1)) IS TRUE AS has_prediction,
           (prob_no_recession BETWEEN 0 AND 1 AND prob_recession BETWEEN 0 AND 1
            AND isfinite(prob_no_recession + prob_recession)) IS TRUE AS in_range,
           row_number() OVER (PARTITION BY model_name, area_id, obs_date
                              ORDER BY scored_at DESC, forecast_id DESC) AS recency
    FROM past_forecasts
)
FROM (SELECT forecast_id, unnest([
          CASE WHEN obs_date IS NULL THEN 'date' END,
          CASE WHEN (recession IN (0, 1) AND target_recession_3m IN (0, 1)) IS NOT TRUE
               THEN 'label' END,
          CASE WHEN NOT has_prediction THEN 'prediction' END,
          CASE WHEN NOT in_range THEN 'range' END,
          CASE WHEN in_range AND abs(prob_no_recession + prob_recession - 1) > 1e-9 THEN 'sum' END,
          CASE WHEN in_range AND has_prediction AND (prediction = 1) <> (prob_recession > 0.5)
               THEN 'decision' END,
          CASE WHEN obs_date IS NOT NULL AND recency > 1 THEN 'superseded' END]) AS rule, area_id
      FROM tested)
WHERE rule IS NOT NULL
