WITH outside AS (
    SELECT id AS customer_id, given_names, surnames,
        (SELECT count(*) FROM sales_orders o WHERE o.customer_id = c.id) AS order_rows
    FROM customers c
    WHERE NOT EXISTS (
        SELECT 1 FROM sales_orders o JOIN shipments s ON s.order_id = o.id
        WHERE o.customer_id = c.id
    )
)
SELECT *, CASE WHEN order_rows = 0 THEN 'no_orders' ELSE 'nothing_shipped' END AS reason
FROM outside
