WITH listed AS (
    SELECT c.id AS customer_id, o.id AS order_id, o.cost, s.address, s.shipped_at,
        row_number() OVER (PARTITION BY c.id, o.id, o.cost) AS copy_no
    FROM shipments s
    JOIN sales_orders o ON o.id = s.order_id
    JOIN customers c ON c.id = o.customer_id
)
SELECT customer_id,
    count(*) AS listing_rows,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (cost > 20000) AS high_cost_orders,
    (sum(cost) FILTER (copy_no = 1))::DECIMAL(29, 4) AS order_cost,
    max(shipped_at) AS last_shipped_at,
    first(address ORDER BY shipped_at DESC, address)
        FILTER (address IS NOT NULL AND shipped_at IS NOT NULL) AS last_address
FROM listed
GROUP BY customer_id
