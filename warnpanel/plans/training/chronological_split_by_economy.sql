SELECT sample_id, economy_id, obs_date AS date,
       row_number() OVER (PARTITION BY economy_id ORDER BY obs_date, sample_id) AS row_no,
       count(*) OVER (PARTITION BY economy_id) AS economy_rows,
       if(row_no <= economy_rows * 4 // 5, 'train', 'test') AS split
FROM training_rows
