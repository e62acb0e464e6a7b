WITH episodes AS (
    SELECT area_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS months
    FROM (SELECT *, year(date) * 12 + month(date)
                    - row_number() OVER (PARTITION BY area_id ORDER BY date) AS run
          FROM current_flags
          WHERE day(date) = 1 AND recession = 1)
    GROUP BY area_id, run
)
SELECT e.*, f.recession IS NOT NULL AS ended
FROM episodes e
LEFT JOIN current_flags f
    ON f.area_id = e.area_id AND f.date = (e.end_date + INTERVAL 1 MONTH)::DATE
