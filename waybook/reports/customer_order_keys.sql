SELECT c.id AS customer_id, o.id AS order_id
FROM sales_orders o
JOIN customers c ON c.id = o.customer_id
