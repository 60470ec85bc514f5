SELECT o.id AS order_id,
    list_sort(list(DISTINCT p.id)) AS province_ids,
    count(DISTINCT l.id) AS locality_count,
    count(*) AS listing_rows,
    max(o.cost) AS cost
FROM shipments s
JOIN sales_orders o ON o.id = s.order_id
JOIN customers c ON c.id = o.customer_id
JOIN localities l ON l.id = s.locality_id
JOIN provinces p ON p.id = l.province_id
GROUP BY o.id
HAVING count(DISTINCT p.id) > 1
