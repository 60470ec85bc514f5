WITH deciding AS (
    SELECT * FROM order_changes
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
), merged AS (
    SELECT id, customer_id, cost, ordered_at FROM sales_orders o
    WHERE NOT EXISTS (SELECT 1 FROM deciding d WHERE d.order_id = o.id)
    UNION ALL
    SELECT order_id, customer_id, cost, ordered_at FROM deciding WHERE op <> 'D'
), signed AS (
    SELECT id, customer_id, cost, -1 AS sign FROM sales_orders
    UNION ALL
    SELECT id, customer_id, cost, 1 FROM merged
)
SELECT s.order_id, c.given_names, c.surnames, o.cost, s.address, sum(o.sign)::BIGINT AS row_change
FROM shipments s
JOIN signed o ON o.id = s.order_id
JOIN customers c ON c.id = o.customer_id
GROUP BY s.order_id, c.given_names, c.surnames, o.cost, s.address
HAVING row_change <> 0
