WITH due AS (
    SELECT id AS order_id, max(cost) AS cost, min(ordered_at) + INTERVAL 168 HOURS AS deadline,
        (SELECT min(shipped_at) FROM shipments s WHERE s.order_id = o.id) AS first_shipped_at
    FROM sales_orders o
    WHERE id IS NOT NULL AND ordered_at IS NOT NULL AND cost > 20000
    GROUP BY id
)
SELECT * FROM due
WHERE deadline < (SELECT max(shipped_at) FROM shipments)
    AND (first_shipped_at IS NULL OR first_shipped_at > deadline)
