WITH entries AS (
    SELECT DISTINCT s.locality_id, s.order_id, o.cost
    FROM shipments s
    JOIN sales_orders o ON o.id = s.order_id
    JOIN customers c ON c.id = o.customer_id
    WHERE s.locality_id IS NOT NULL AND o.cost IS NOT NULL
), counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY locality_id ORDER BY cost) AS not_above,
        count(*) OVER (PARTITION BY locality_id) AS entry_count
    FROM entries
)
SELECT locality_id, order_id, cost,
    min(cost) FILTER (not_above * 100 >= entry_count * 95) OVER (PARTITION BY locality_id)
        AS cost_limit,
    entry_count
FROM counted
QUALIFY cost > cost_limit
