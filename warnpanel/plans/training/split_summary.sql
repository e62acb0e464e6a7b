SELECT split, count(sample_id) AS records, count(DISTINCT area_id) AS areas,
       count(*) FILTER (target_recession_3m = 1) AS positives,
       positives / nullif(records, 0) AS positive_share,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT unnest(['train', 'test', 'all']) AS split)
LEFT JOIN (SELECT * REPLACE (unnest([split, 'all']) AS split) FROM samples) USING (split)
GROUP BY split
