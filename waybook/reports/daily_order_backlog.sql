WITH placed AS (
    SELECT id, max(cost) AS cost, make_timestamp(epoch_us(min(ordered_at)))::DATE AS opens
    FROM sales_orders
    WHERE id IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY id
), shipped AS (
    SELECT order_id, make_timestamp(epoch_us(min(shipped_at)))::DATE AS leaves
    FROM shipments
    GROUP BY order_id
), lives AS (
    SELECT cost, opens, CASE WHEN leaves < opens THEN opens ELSE leaves END AS closes
    FROM placed LEFT JOIN shipped ON order_id = id
), days AS (
    SELECT unnest(generate_series(min(opens), max(coalesce(closes, opens)), INTERVAL 1 DAY))::DATE
        AS report_date
    FROM lives
), states AS (
    SELECT *, opens IS NOT NULL AND closes IS DISTINCT FROM report_date AS is_open
    FROM days
    LEFT JOIN lives ON report_date BETWEEN opens AND coalesce(closes, DATE '9999-12-31')
)
SELECT report_date,
    count(*) FILTER (opens = report_date) AS opened,
    count(*) FILTER (closes = report_date) AS closed,
    count(*) FILTER (is_open) AS open_orders,
    count(*) FILTER (is_open AND cost > 20000) AS open_high_cost,
    coalesce(sum(cost) FILTER (is_open), 0)::DECIMAL(29,4) AS open_cost
FROM states
GROUP BY report_date
