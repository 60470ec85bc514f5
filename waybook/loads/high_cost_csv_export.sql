SELECT c.given_names, c.surnames, o.cost, s.address
FROM shipments s
JOIN sales_orders o ON o.id = s.order_id
JOIN customers c ON c.id = o.customer_id
WHERE o.cost > 20000
