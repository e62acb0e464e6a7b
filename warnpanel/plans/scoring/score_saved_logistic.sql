SELECT row_id, area_id, date, (1 / (1 + exp(-z)) > 0.5)::INT::DOUBLE AS prediction,
       1 / (1 + exp(z)) AS prob_no_recession, 1 / (1 + exp(-z)) AS prob_recession
FROM dated_rows JOIN log_odds USING (row_id)
