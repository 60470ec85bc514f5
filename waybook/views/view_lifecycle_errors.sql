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
SELECT step, outcome,
    CASE
        WHEN step BETWEEN 4 AND 6 THEN (SELECT count(*) FROM listing)
        WHEN step = 7 THEN (SELECT count(*) FROM geo_listing)
    END AS row_count
FROM (VALUES
    (1, 'not_found'), (2, 'not_found'), (3, 'not_found'), (4, 'ok'), (5, 'already_exists'),
    (6, 'invalid'), (7, 'ok'), (8, 'ok'), (9, 'not_found')
) AS steps(step, outcome)
