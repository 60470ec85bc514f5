SELECT order_id, locality_id, address, shipped_at,
    min(recorded_at) AS first_recorded_at,
    max(recorded_at) AS last_recorded_at,
    count(*) AS copies
FROM shipments
GROUP BY order_id, locality_id, address, shipped_at
