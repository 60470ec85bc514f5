WITH listed AS (
    SELECT c.id AS customer_id, o.id AS order_id, o.cost
    FROM shipments s
    JOIN sales_orders o ON o.id = s.order_id
    JOIN customers c ON c.id = o.customer_id
)
SELECT threshold,
    count(order_id) AS rows_above,
    count(DISTINCT order_id) AS orders_above,
    count(DISTINCT customer_id) AS customers_above,
    count(order_id) / nullif((SELECT count(*) FROM listed), 0) AS row_share
FROM generate_series(0, 100000, 1000) AS thresholds(threshold)
LEFT JOIN listed ON cost > threshold
GROUP BY threshold
