SELECT c.id AS customer_id, c.given_names, c.surnames, o.id AS order_id, o.cost
FROM sales_orders o
JOIN customers c ON c.id = o.customer_id
