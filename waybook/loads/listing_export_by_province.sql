SELECT p.id AS province_id, c.given_names, c.surnames, o.cost, s.address,
    l.name AS locality, p.name AS province
FROM shipments s
JOIN sales_orders o ON o.id = s.order_id
JOIN customers c ON c.id = o.customer_id
JOIN localities l ON l.id = s.locality_id
JOIN provinces p ON p.id = l.province_id
