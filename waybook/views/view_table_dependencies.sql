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
SELECT step, missing_table, step BETWEEN 2 AND 5 AS view_exists,
    CASE
        WHEN step IN (2, 4) THEN (SELECT count(*) FROM listing)
        WHEN step = 3 THEN (SELECT count(*) FROM listing WHERE cost > 20000)
        WHEN step = 5 THEN (SELECT count(*) FROM geo_listing)
    END AS row_count
FROM (VALUES
    (1, 'shipments'), (2, NULL), (3, NULL), (4, 'localities'), (5, NULL), (6, NULL)
) AS steps(step, missing_table)
