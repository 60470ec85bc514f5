SELECT c.given_names, c.surnames, o.cost, s.address, l.name AS locality, p.name AS province,
    CASE
        WHEN l.id IS NULL THEN 'no_locality'
        WHEN p.id IS NULL THEN 'no_province'
        ELSE 'ok'
    END AS geo_status
FROM shipments s
JOIN sales_orders o ON o.id = s.order_id
JOIN customers c ON c.id = o.customer_id
LEFT JOIN localities l ON l.id = s.locality_id
LEFT JOIN provinces p ON p.id = l.province_id
