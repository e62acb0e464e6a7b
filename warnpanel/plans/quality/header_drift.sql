WITH successions AS (
    SELECT delivery_id, area_id,
           lag(delivery_id) OVER (PARTITION BY area_id ORDER BY received_at, delivery_id)
               AS previous_delivery_id
    FROM csv_deliveries
    WHERE indicator_csv <> ''
    QUALIFY previous_delivery_id IS NOT NULL
),
positions AS (
    SELECT s.*, title, field_no AS new_field
    FROM successions s JOIN delivery_titles USING (delivery_id)
    UNION ALL BY NAME
    SELECT s.*, title, field_no AS old_field
    FROM successions s JOIN delivery_titles t ON t.delivery_id = s.previous_delivery_id
)
SELECT delivery_id, title, area_id, previous_delivery_id,
       CASE WHEN count(old_field) = 0 THEN 'added'
            WHEN count(new_field) = 0 THEN 'removed'
            ELSE 'moved' END AS change,
       min(old_field) AS old_position, min(new_field) AS new_position
FROM positions
GROUP BY ALL
HAVING old_position IS DISTINCT FROM new_position
