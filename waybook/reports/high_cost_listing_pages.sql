WITH numbered AS (
    SELECT c.given_names, c.surnames, o.cost, s.address,
        row_number() OVER (
            ORDER BY o.cost DESC, c.surnames NULLS LAST, c.given_names NULLS LAST,
                s.address NULLS LAST
        ) AS line_no
    FROM shipments s
    JOIN sales_orders o ON o.id = s.order_id
    JOIN customers c ON c.id = o.customer_id
    WHERE o.cost > 20000
)
SELECT line_no, (line_no - 1) // 50 + 1 AS page_no, given_names, surnames, cost, address
FROM numbered
