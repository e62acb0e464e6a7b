SELECT model_name, least(floor(prob_recession * 10), 9)::INT AS bin, count(*) AS records,
       avg(prob_recession) AS mean_probability, avg(target) AS observed_share,
       avg((prob_recession - target) ** 2) AS brier
FROM graded
GROUP BY ALL
