SELECT row_no::INT AS row_no, sample_id, area_id, date, recession, target_recession_3m
FROM samples
WHERE row_no <= 10
