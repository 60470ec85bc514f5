WITH entries AS (
    SELECT p.id AS province_id, o.id AS order_id, max(o.cost) AS cost, count(*) AS listing_rows
    FROM shipments s
    JOIN sales_orders o ON o.id = s.order_id
    JOIN customers c ON c.id = o.customer_id
    JOIN localities l ON l.id = s.locality_id
    JOIN provinces p ON p.id = l.province_id
    WHERE o.cost IS NOT NULL
    GROUP BY p.id, o.id
)
SELECT *, (rank() OVER (PARTITION BY province_id ORDER BY cost DESC))::INTEGER AS cost_rank
FROM entries
QUALIFY cost_rank <= 10
