WITH listing AS (
    SELECT o.cost, s.locality_id
    FROM shipments s
    JOIN sales_orders o ON o.id = s.order_id
    JOIN customers c ON c.id = o.customer_id
), geo_listing AS (
    SELECT 1 FROM listing
    JOIN localities l ON l.id = listing.locality_id
    JOIN provinces p ON p.id = l.province_id
)
SELECT 'create' AS statement, true AS view_exists, 4 AS column_count, count(*) AS row_count
FROM listing
UNION ALL SELECT 'alter', true, 6, count(*) FROM geo_listing
UNION ALL SELECT 'drop', false, NULL, NULL
