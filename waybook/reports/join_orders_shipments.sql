SELECT s.order_id, o.cost, s.address
FROM shipments s
JOIN sales_orders o ON o.id = s.order_id
