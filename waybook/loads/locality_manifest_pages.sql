WITH numbered AS (
    SELECT s.locality_id, make_timestamp(epoch_us(s.shipped_at))::DATE AS ship_date,
        struct_pack(s.address, c.surnames, c.given_names, s.order_id) AS stop,
        row_number() OVER (
            PARTITION BY s.locality_id, ship_date
            ORDER BY s.address NULLS FIRST, c.surnames NULLS FIRST, c.given_names NULLS FIRST,
                s.order_id
        ) AS stop_no
    FROM shipments s
    JOIN sales_orders o ON o.id = s.order_id
    JOIN customers c ON c.id = o.customer_id
    WHERE s.locality_id IS NOT NULL AND s.shipped_at IS NOT NULL
)
SELECT locality_id, ship_date, (stop_no - 1) // 40 + 1 AS page_no,
    count(*) OVER (PARTITION BY locality_id, ship_date) AS page_count,
    count(*) AS stop_count,
    list(stop ORDER BY stop_no) AS stops
FROM numbered
GROUP BY locality_id, ship_date, page_no
