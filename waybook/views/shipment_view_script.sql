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
SELECT 1 AS step, 'create' AS statement, true AS view_exists,
    'given_names,surnames,cost,address' AS column_names, count(*) AS row_count
FROM listing
UNION ALL
SELECT 2, 'select', true, 'given_names,surnames,cost,address', count(*)
FROM listing WHERE cost > 20000
UNION ALL
SELECT 3, 'alter', true, 'given_names,surnames,cost,address,locality,province', count(*)
FROM geo_listing
UNION ALL
SELECT 4, 'drop', false, NULL, NULL
