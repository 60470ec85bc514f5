WITH both_views AS (
    SELECT c.given_names, c.surnames, o.cost, s.address, false AS altered
    FROM shipments s
    JOIN sales_orders o ON o.id = s.order_id
    JOIN customers c ON c.id = o.customer_id
    UNION ALL
    SELECT c.given_names, c.surnames, o.cost, s.address, true
    FROM shipments s
    JOIN sales_orders o ON o.id = s.order_id
    JOIN customers c ON c.id = o.customer_id
    JOIN localities l ON l.id = s.locality_id
    JOIN provinces p ON p.id = l.province_id
)
SELECT given_names, surnames, cost, address,
    count(*) FILTER (NOT altered) AS rows_before,
    count(*) FILTER (altered) AS rows_after
FROM both_views
GROUP BY given_names, surnames, cost, address
HAVING rows_before <> rows_after
