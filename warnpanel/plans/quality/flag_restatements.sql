WITH first_flags AS (
    FROM typed_flags
    WHERE date IS NOT NULL AND recession IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id, date ORDER BY received_at, flag_id) = 1
)
SELECT area_id, count(*) AS flagged_dates,
       count(*) FILTER (c.recession > f.recession) AS restated_as_recession,
       count(*) FILTER (c.recession < f.recession) AS restated_as_calm,
       avg(f.received_at::DATE - date) AS mean_first_delay,
       (max(c.received_at::DATE - date) FILTER (c.recession <> f.recession))::INT
           AS longest_restatement_delay
FROM first_flags f JOIN current_flags c USING (area_id, date)
GROUP BY ALL
