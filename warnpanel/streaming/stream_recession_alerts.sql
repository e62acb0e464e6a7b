SELECT area_id, date, row_id, if(prob_recession > 0.5, 'raised', 'cleared') AS alert, prob_recession
FROM (SELECT *, 1 / (1 + exp(-z)) AS prob_recession FROM current_rows JOIN log_odds USING (row_id))
QUALIFY (prob_recession > 0.5)
     <> lag(prob_recession > 0.5, 1, false) OVER (PARTITION BY area_id ORDER BY date)
