SELECT DISTINCT model_name, prob_recession AS threshold,
       (sum(target) OVER at_least)::BIGINT AS tp,
       (sum(1 - target) OVER at_least)::BIGINT AS fp,
       tp / nullif(sum(target) OVER (PARTITION BY model_name), 0) AS true_positive_rate,
       fp / nullif(sum(1 - target) OVER (PARTITION BY model_name), 0) AS false_positive_rate,
       tp / (tp + fp) AS precision
FROM graded
WINDOW at_least AS (PARTITION BY model_name ORDER BY prob_recession DESC)
