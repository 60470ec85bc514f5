SELECT id, cost FROM sales_orders WHERE cost > 20000
