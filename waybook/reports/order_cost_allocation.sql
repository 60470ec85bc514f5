WITH costs AS (
    SELECT id, (max(cost)::DECIMAL(38, 4) * 10000)::HUGEINT AS units FROM sales_orders GROUP BY id
), numbered AS (
    SELECT s.order_id, s.locality_id, s.address, s.shipped_at, units,
        row_number() OVER (
            PARTITION BY s.order_id
            ORDER BY s.shipped_at NULLS LAST, s.locality_id NULLS LAST, s.address NULLS LAST
        ) AS shipment_no,
        count(*) OVER (PARTITION BY s.order_id) AS n
    FROM shipments s
    JOIN costs ON costs.id = s.order_id
), shared AS (
    SELECT *, sign(units) * (abs(units) // n + (shipment_no <= abs(units) % n)::INTEGER) AS share
    FROM numbered
)
SELECT order_id, shipment_no, locality_id, address, shipped_at,
    (share::DECIMAL(30, 0) * 0.0001)::DECIMAL(19, 4) AS allocated_cost
FROM shared
