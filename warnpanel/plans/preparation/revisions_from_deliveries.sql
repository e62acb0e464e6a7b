WITH statements AS (
    SELECT delivery_id, date, indicator_name, area_id, received_at, value
    FROM delivery_cells
    JOIN indicator_catalog USING (title)
    JOIN (SELECT delivery_id, received_at FROM csv_deliveries) USING (delivery_id)
    QUALIFY row_number() OVER (PARTITION BY delivery_id, date, indicator_name
                               ORDER BY line_no DESC, field_no) = 1
)
SELECT delivery_id, date, indicator_name, area_id, received_at AS published_at,
       lag(delivery_id) OVER cell AS previous_delivery_id, lag(value) OVER cell AS old_value,
       value AS new_value
FROM statements
WINDOW cell AS (PARTITION BY area_id, date, indicator_name ORDER BY received_at, delivery_id)
QUALIFY previous_delivery_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
