SELECT economy_id, count(*) AS records, cut_date,
       count(*) FILTER (date <= cut_date) AS train_rows,
       count(*) FILTER (date > cut_date) AS test_rows
FROM samples
JOIN (SELECT economy_id, list(date ORDER BY date)[(count(*) * 4 + 4) // 5] AS cut_date
      FROM samples
      GROUP BY economy_id) USING (economy_id)
GROUP BY economy_id, cut_date
