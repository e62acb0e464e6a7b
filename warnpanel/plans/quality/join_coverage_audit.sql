SELECT area_id,
       count(r.n * f.n) AS matched_dates,
       count(*) FILTER (f.n IS NULL) AS indicator_only_dates,
       count(*) FILTER (r.n IS NULL) AS flag_only_dates,
       coalesce(sum(r.n * f.n), 0)::BIGINT AS joined_rows,
       joined_rows - matched_dates AS surplus_rows
FROM (SELECT area_id, date, count(*) AS n FROM dated_rows GROUP BY ALL) r
FULL JOIN (SELECT area_id, date, count(*) AS n
           FROM typed_flags WHERE date IS NOT NULL GROUP BY ALL) f
    USING (area_id, date)
GROUP BY area_id
