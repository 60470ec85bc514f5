SELECT s.locality_id, make_timestamp(epoch_us(s.shipped_at))::DATE AS ship_date,
    count(*) AS stop_count,
    list(
        struct_pack(s.address, c.surnames, c.given_names, s.order_id)
        ORDER BY s.address NULLS FIRST, c.surnames NULLS FIRST, c.given_names NULLS FIRST,
            s.order_id
    ) AS stops
FROM shipments s
JOIN sales_orders o ON o.id = s.order_id
JOIN customers c ON c.id = o.customer_id
WHERE s.locality_id IS NOT NULL AND s.shipped_at IS NOT NULL
GROUP BY s.locality_id, ship_date
