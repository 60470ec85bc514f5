SELECT p.name AS province,
    count(*) FILTER (s.recorded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS rows_before,
    count(*) AS rows_after
FROM shipments s
JOIN sales_orders o ON o.id = s.order_id
JOIN customers c ON c.id = o.customer_id
JOIN localities l ON l.id = s.locality_id
JOIN provinces p ON p.id = l.province_id
GROUP BY p.name
