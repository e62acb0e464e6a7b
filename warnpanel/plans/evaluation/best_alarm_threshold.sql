WITH candidates AS (
    SELECT DISTINCT economy_id, model_name, prob_recession AS threshold,
           (sum(target) OVER at_least)::BIGINT AS tp,
           (sum(1 - target) OVER at_least)::BIGINT AS fp,
           (sum(target) OVER (PARTITION BY economy_id, model_name))::BIGINT - tp AS fn
    FROM graded
    WINDOW at_least AS (PARTITION BY economy_id, model_name ORDER BY prob_recession DESC)
)
SELECT *, 2 * tp / (2 * tp + fp + fn) AS f1
FROM candidates
WHERE tp + fn > 0
QUALIFY row_number() OVER (PARTITION BY economy_id, model_name ORDER BY f1 DESC, threshold DESC) = 1
