SELECT model_name, rule, count(*) AS records, avg((guess = target)::INT) AS accuracy,
       avg(guess) FILTER (target = 1) AS hit_rate,
       avg(guess) FILTER (target = 0) AS false_alarm_rate,
       (hit_rate + 1 - false_alarm_rate) / 2 AS balanced_accuracy
FROM (SELECT model_name, target, unnest(['model', 'never', 'persistence']) AS rule,
             unnest([prediction, 0, recession]) AS guess
      FROM graded
      WHERE recession IN (0, 1))
GROUP BY model_name, rule
