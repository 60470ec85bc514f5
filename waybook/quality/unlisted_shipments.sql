WITH judged AS (
    SELECT order_id, locality_id, address, shipped_at,
        CASE
            WHEN NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.id = s.order_id)
                THEN 'no_order'
            WHEN NOT EXISTS (
                SELECT 1 FROM sales_orders o JOIN customers c ON c.id = o.customer_id
                WHERE o.id = s.order_id
            ) THEN 'no_customer'
            WHEN NOT EXISTS (SELECT 1 FROM localities l WHERE l.id = s.locality_id)
                THEN 'no_locality'
            WHEN NOT EXISTS (
                SELECT 1 FROM localities l JOIN provinces p ON p.id = l.province_id
                WHERE l.id = s.locality_id
            ) THEN 'no_province'
        END AS reason
    FROM shipments s
)
SELECT * FROM judged WHERE reason IS NOT NULL
