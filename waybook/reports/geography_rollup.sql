WITH listed AS (
    SELECT p.name AS province, l.name AS locality, o.id AS order_id, c.id AS customer_id, o.cost
    FROM shipments s
    JOIN sales_orders o ON o.id = s.order_id
    JOIN customers c ON c.id = o.customer_id
    JOIN localities l ON l.id = s.locality_id
    JOIN provinces p ON p.id = l.province_id
), levels AS (
    SELECT 'locality' AS level, * FROM listed
    UNION ALL SELECT 'province', province, NULL, order_id, customer_id, cost FROM listed
    UNION ALL SELECT 'total', NULL, NULL, order_id, customer_id, cost FROM listed
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY level, province, locality, order_id, cost) AS copy_no
    FROM levels
)
SELECT level, province, locality,
    count(*) AS listing_rows,
    count(*) FILTER (cost > 20000) AS high_cost_rows,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    (sum(cost) FILTER (copy_no = 1))::DECIMAL(29, 4) AS order_cost
FROM numbered
GROUP BY level, province, locality
