WITH leads AS (
    SELECT r.row_id, r.months_ahead, f.recession
    FROM (SELECT *, unnest(range(13))::INT AS months_ahead FROM current_rows) r
    JOIN current_flags f
        ON f.area_id = r.area_id AND f.date = (r.date + to_months(r.months_ahead))::DATE
)
SELECT indicator_name, months_ahead, count(finite) AS pairs,
       CASE WHEN min(finite) < max(finite) AND min(recession) < max(recession)
            THEN corr(finite, recession) END AS correlation
FROM (SELECT indicator_name, unnest(range(13))::INT AS months_ahead FROM raw_names)
LEFT JOIN (FROM leads JOIN dated_cells USING (row_id) WHERE finite IS NOT NULL)
    USING (indicator_name, months_ahead)
GROUP BY ALL
