WITH present AS (
    SELECT 'indicators' AS source, area_id, date_trunc('month', date) AS month_start FROM dated_rows
    UNION
    SELECT 'flags', area_id, date_trunc('month', date) FROM typed_flags WHERE date IS NOT NULL
)
SELECT source, area_id,
       (month_start + INTERVAL 1 MONTH)::DATE AS gap_start,
       (next_start - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', month_start, next_start) - 1)::INT AS months
FROM (SELECT *, lead(month_start) OVER (PARTITION BY source, area_id ORDER BY month_start)
                    AS next_start
      FROM present)
WHERE date_diff('month', month_start, next_start) > 1
