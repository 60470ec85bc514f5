SELECT order_id, locality_id, address FROM shipments
