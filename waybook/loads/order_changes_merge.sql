WITH deciding AS (
    SELECT * FROM order_changes
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
), merged AS (
    SELECT id, customer_id, cost, ordered_at FROM sales_orders o
    WHERE NOT EXISTS (SELECT 1 FROM deciding d WHERE d.order_id = o.id)
    UNION ALL
    SELECT order_id, customer_id, cost, ordered_at FROM deciding WHERE op <> 'D'
)
SELECT * FROM merged
