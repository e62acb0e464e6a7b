WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY economy_id, model_name ORDER BY prob_recession)
              + (count(*) OVER (PARTITION BY economy_id, model_name, prob_recession) - 1) / 2
              AS mid_rank,
           avg(target) OVER (PARTITION BY economy_id, model_name ORDER BY prob_recession DESC)
              AS share_above
    FROM graded
)
SELECT economy_id, model_name,
       count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
       (sum(mid_rank * target) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc,
       avg(share_above) FILTER (target = 1) AS average_precision
FROM ranked
GROUP BY economy_id, model_name
