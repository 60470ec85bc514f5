WITH listed AS (
    SELECT p.id AS province_id, o.cost,
        date_trunc('month', make_timestamp(epoch_us(s.shipped_at)))::DATE AS ship_month
    FROM shipments s
    JOIN sales_orders o ON o.id = s.order_id
    JOIN customers c ON c.id = o.customer_id
    JOIN localities l ON l.id = s.locality_id
    JOIN provinces p ON p.id = l.province_id
), months AS (
    SELECT province_id,
        unnest(generate_series(min(ship_month), max(ship_month), INTERVAL 1 MONTH))::DATE
            AS ship_month
    FROM listed
    GROUP BY province_id
), counted AS (
    SELECT m.province_id, m.ship_month,
        count(l.province_id) AS listing_rows,
        count(*) FILTER (l.cost > 20000) AS high_cost_rows
    FROM months m
    LEFT JOIN listed l ON l.province_id = m.province_id AND l.ship_month = m.ship_month
    GROUP BY m.province_id, m.ship_month
)
SELECT *,
    listing_rows - lag(listing_rows) OVER in_time AS row_change,
    (sum(listing_rows) OVER in_time)::BIGINT AS running_rows
FROM counted
WINDOW in_time AS (PARTITION BY province_id ORDER BY ship_month)
