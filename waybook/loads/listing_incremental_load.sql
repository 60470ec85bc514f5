SELECT
    CASE
        WHEN s.recorded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1
        WHEN s.recorded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 2
        WHEN s.recorded_at < TIMESTAMPTZ '2025-12-01 00:00:00+00' THEN 3
        ELSE 4
    END AS batch_no,
    date_trunc('month', make_timestamp(epoch_us(s.shipped_at)))::DATE AS ship_month,
    c.given_names, c.surnames, o.cost, s.address
FROM shipments s
JOIN sales_orders o ON o.id = s.order_id
JOIN customers c ON c.id = o.customer_id
