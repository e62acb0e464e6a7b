SELECT forecast_id, model_name, area_id, date, count(DISTINCT revision_id) AS revisions,
       count(DISTINCT indicator_name) AS indicators, max(published_at) AS last_published_at
FROM current_forecasts JOIN indicator_revisions USING (area_id, obs_date)
WHERE published_at > scored_at
GROUP BY ALL
