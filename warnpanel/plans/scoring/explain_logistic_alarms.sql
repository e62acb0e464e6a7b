SELECT row_id,
       (row_number() OVER (PARTITION BY row_id ORDER BY contribution DESC, term))::INT AS place,
       area_id, date, term AS indicator_name, value, contribution
FROM (SELECT *, weight * (value - fill_value) / std_dev AS contribution FROM term_values)
JOIN log_odds USING (row_id)
JOIN dated_rows USING (row_id)
WHERE z > 0 AND contribution > 0
QUALIFY place <= 3
