WITH deciding AS (
    SELECT * FROM order_changes
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
), orders_as_read AS (
    SELECT reading_no, id, customer_id, cost
    FROM sales_orders o, (VALUES (1), (2), (3)) AS readings(reading_no)
    WHERE reading_no < 3 OR NOT EXISTS (SELECT 1 FROM deciding d WHERE d.order_id = o.id)
    UNION ALL
    SELECT 3, order_id, customer_id, cost FROM deciding WHERE op <> 'D'
)
SELECT reading_no, c.given_names, c.surnames, o.cost, s.address
FROM shipments s
JOIN orders_as_read o ON o.id = s.order_id
JOIN customers c ON c.id = o.customer_id
WHERE o.cost > 20000
    AND (reading_no > 1 OR make_timestamp(epoch_us(s.recorded_at)) < TIMESTAMP '2025-01-01')
