SELECT id AS order_id, customer_id, cost, ordered_at, coalesce(cost > 20000, false) AS high_cost
FROM sales_orders o
WHERE NOT EXISTS (SELECT 1 FROM shipments s WHERE s.order_id = o.id)
