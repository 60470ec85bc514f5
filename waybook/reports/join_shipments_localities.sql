SELECT s.order_id, s.address, l.name AS locality
FROM shipments s
JOIN localities l ON l.id = s.locality_id
