WITH timed AS (
    SELECT p.id AS province_id, epoch(s.shipped_at - o.ordered_at) / 3600 AS hours
    FROM shipments s
    JOIN sales_orders o ON o.id = s.order_id
    JOIN customers c ON c.id = o.customer_id
    JOIN localities l ON l.id = s.locality_id
    JOIN provinces p ON p.id = l.province_id
)
SELECT province_id,
    count(*) AS listing_rows,
    count(*) FILTER (hours IS NULL) AS undated,
    count(*) FILTER (hours < 0) AS before_order,
    count(*) FILTER (hours >= 0 AND hours <= 24) AS within_day,
    count(*) FILTER (hours > 24 AND hours <= 168) AS within_week,
    count(*) FILTER (hours > 168) AS later
FROM timed
GROUP BY province_id
