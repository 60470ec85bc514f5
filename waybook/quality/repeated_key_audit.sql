SELECT 'customers' AS table_name, id, count(*) AS row_count, count(DISTINCT t) AS versions,
    (SELECT count(*) FROM sales_orders r WHERE r.customer_id = t.id) AS referring_rows
FROM customers t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'sales_orders' AS table_name, id, count(*) AS row_count, count(DISTINCT t) AS versions,
    (SELECT count(*) FROM shipments r WHERE r.order_id = t.id) AS referring_rows
FROM sales_orders t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'localities' AS table_name, id, count(*) AS row_count, count(DISTINCT t) AS versions,
    (SELECT count(*) FROM shipments r WHERE r.locality_id = t.id) AS referring_rows
FROM localities t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'provinces' AS table_name, id, count(*) AS row_count, count(DISTINCT t) AS versions,
    (SELECT count(*) FROM localities r WHERE r.province_id = t.id) AS referring_rows
FROM provinces t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
