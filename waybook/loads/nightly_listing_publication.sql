WITH fields AS (
    SELECT string_split(regexp_replace(raw_line, '\r\z', ''), '|') AS f FROM shipment_extract
), pooled AS (
    SELECT order_id, locality_id, address, epoch_us(shipped_at) FROM shipments
    UNION
    SELECT try_cast(f[1] AS BIGINT), try_cast(f[2] AS BIGINT), nullif(f[3], ''),
        epoch_us(try_cast(f[4] AS TIMESTAMP))
    FROM fields
    WHERE len(f) = 4
        AND regexp_full_match(f[1], '[0-9]{0,18}')
        AND regexp_full_match(f[2], '[0-9]{0,18}')
        AND (f[4] = '' OR length(f[4]) = 19 AND f[4] >= '0001'
            AND strftime(try_cast(f[4] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[4])
), deciding AS (
    SELECT * FROM order_changes
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
), changed AS (
    SELECT id, customer_id, cost FROM sales_orders o
    WHERE NOT EXISTS (SELECT 1 FROM deciding d WHERE d.order_id = o.id)
    UNION ALL
    SELECT order_id, customer_id, cost FROM deciding WHERE op <> 'D'
)
SELECT c.given_names, c.surnames, o.cost, s.address, l.name AS locality, p.name AS province
FROM pooled s
JOIN changed o ON o.id = s.order_id
JOIN customers c ON c.id = o.customer_id
JOIN localities l ON l.id = s.locality_id
JOIN provinces p ON p.id = l.province_id
