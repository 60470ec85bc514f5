WITH dispatched AS (
    SELECT s.order_id, s.address, s.shipped_at, o.cost AS entered_cost,
        (
            SELECT max(change_id) FROM order_changes g
            WHERE g.order_id = s.order_id AND g.changed_at <= s.shipped_at
        ) AS change_id
    FROM shipments s
    JOIN sales_orders o ON o.id = s.order_id
    JOIN customers c ON c.id = o.customer_id
)
SELECT d.*,
    CASE
        WHEN d.change_id IS NULL THEN d.entered_cost
        WHEN g.op <> 'D' THEN g.cost
    END AS cost_at_dispatch,
    coalesce(g.op = 'D', false) AS cancelled
FROM dispatched d
LEFT JOIN (SELECT DISTINCT change_id, op, cost FROM order_changes) g ON g.change_id = d.change_id
