WITH RECURSIVE used AS (
    SELECT DISTINCT c.id, s.locality_id,
        nullif(lower(regexp_replace(trim(s.address, ' '), ' +', ' ', 'g')), '') AS address
    FROM shipments s
    JOIN sales_orders o ON o.id = s.order_id
    JOIN customers c ON c.id = o.customer_id
), links AS (
    SELECT DISTINCT a.id AS one, b.id AS other
    FROM used a
    JOIN used b ON b.locality_id = a.locality_id AND b.address = a.address
), reached(customer_id, origin) AS (
    SELECT DISTINCT id, id FROM customers WHERE id IS NOT NULL
    UNION
    SELECT l.other, r.origin
    FROM reached r
    JOIN links l ON l.one = r.customer_id
    WHERE r.origin < l.other
), grouped AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
