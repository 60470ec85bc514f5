SELECT id AS order_id, customer_id, cost FROM sales_orders WHERE cost > 20000
