WITH listed AS (
    SELECT o.customer_id, s.order_id, s.locality_id
    FROM shipments s
    JOIN sales_orders o ON o.id = s.order_id
    JOIN customers c ON c.id = o.customer_id
), counted AS (
    SELECT key_name, key_value, count(*) AS row_estimate
    FROM listed UNPIVOT (key_value FOR key_name IN (customer_id, order_id, locality_id))
    GROUP BY key_name, key_value
)
SELECT *, (sum(row_estimate) OVER (PARTITION BY key_name))::BIGINT AS total_rows
FROM counted
QUALIFY row_estimate * 100 >= total_rows
