SELECT s.order_id, s.locality_id, s.address, s.shipped_at, max(o.cost) AS cost
FROM shipments s
JOIN sales_orders o ON o.id = s.order_id
JOIN customers c ON c.id = o.customer_id
WHERE o.cost > 20000
GROUP BY s.order_id, s.locality_id, s.address, s.shipped_at
