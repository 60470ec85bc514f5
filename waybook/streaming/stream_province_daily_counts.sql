SELECT p.id AS province_id, make_timestamp(epoch_us(s.shipped_at))::DATE AS ship_date,
    count(*) AS listing_rows,
    count(*) FILTER (o.cost > 20000) AS high_cost_rows,
    count(*) FILTER (s.recorded_at > s.shipped_at + INTERVAL 24 HOURS) AS late_rows
FROM shipments s
JOIN sales_orders o ON o.id = s.order_id
JOIN customers c ON c.id = o.customer_id
JOIN localities l ON l.id = s.locality_id
JOIN provinces p ON p.id = l.province_id
WHERE s.shipped_at IS NOT NULL
GROUP BY p.id, ship_date
