SELECT sample_id, date, row_no, split FROM samples
