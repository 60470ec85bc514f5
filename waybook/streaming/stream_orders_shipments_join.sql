SELECT s.order_id, o.customer_id, o.cost, o.ordered_at, s.address, s.shipped_at
FROM shipments s
JOIN sales_orders o ON o.id = s.order_id
WHERE s.shipped_at BETWEEN o.ordered_at AND o.ordered_at + INTERVAL 720 HOURS
