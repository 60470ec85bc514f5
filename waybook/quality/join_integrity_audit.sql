WITH children(link, key) AS (
    SELECT 'sales_orders.customer_id', customer_id FROM sales_orders
    UNION ALL SELECT 'shipments.order_id', order_id FROM shipments
    UNION ALL SELECT 'shipments.locality_id', locality_id FROM shipments
    UNION ALL SELECT 'localities.province_id', province_id FROM localities
), parents(link, key) AS (
    SELECT 'sales_orders.customer_id', id FROM customers
    UNION ALL SELECT 'shipments.order_id', id FROM sales_orders
    UNION ALL SELECT 'shipments.locality_id', id FROM localities
    UNION ALL SELECT 'localities.province_id', id FROM provinces
), matched AS (
    SELECT *, (SELECT count(*) FROM parents p WHERE p.link = c.link AND p.key = c.key) AS matches
    FROM children c
)
SELECT l.link,
    count(matches) AS child_rows,
    count(matches) FILTER (key IS NULL) AS null_keys,
    count(*) FILTER (key IS NOT NULL AND matches = 0) AS dangling,
    count(*) FILTER (matches = 1) AS matched_once,
    count(*) FILTER (matches > 1) AS matched_many,
    coalesce(sum(matches), 0)::BIGINT AS joined_rows,
    (
        SELECT count(*) FROM parents p
        WHERE p.link = l.link
            AND NOT EXISTS (SELECT 1 FROM children c WHERE c.link = p.link AND c.key = p.key)
    ) AS unused_parents
FROM (VALUES
    ('sales_orders.customer_id'), ('shipments.order_id'),
    ('shipments.locality_id'), ('localities.province_id')
) AS l(link)
LEFT JOIN matched m ON m.link = l.link
GROUP BY l.link
