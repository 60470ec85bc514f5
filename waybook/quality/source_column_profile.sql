WITH cells(table_name, column_name, value) AS (
    SELECT 'customers', 'id', id::VARCHAR FROM customers
    UNION ALL SELECT 'customers', 'given_names', given_names::VARCHAR FROM customers
    UNION ALL SELECT 'customers', 'surnames', surnames::VARCHAR FROM customers
    UNION ALL SELECT 'sales_orders', 'id', id::VARCHAR FROM sales_orders
    UNION ALL SELECT 'sales_orders', 'customer_id', customer_id::VARCHAR FROM sales_orders
    UNION ALL SELECT 'sales_orders', 'cost', cost::VARCHAR FROM sales_orders
    UNION ALL SELECT 'shipments', 'order_id', order_id::VARCHAR FROM shipments
    UNION ALL SELECT 'shipments', 'locality_id', locality_id::VARCHAR FROM shipments
    UNION ALL SELECT 'shipments', 'address', address::VARCHAR FROM shipments
    UNION ALL SELECT 'localities', 'id', id::VARCHAR FROM localities
    UNION ALL SELECT 'localities', 'name', name::VARCHAR FROM localities
    UNION ALL SELECT 'localities', 'province_id', province_id::VARCHAR FROM localities
    UNION ALL SELECT 'provinces', 'id', id::VARCHAR FROM provinces
    UNION ALL SELECT 'provinces', 'name', name::VARCHAR FROM provinces
), profiled(table_name, column_name) AS (
    VALUES
        ('customers', 'id'), ('customers', 'given_names'), ('customers', 'surnames'),
        ('sales_orders', 'id'), ('sales_orders', 'customer_id'), ('sales_orders', 'cost'),
        ('shipments', 'order_id'), ('shipments', 'locality_id'), ('shipments', 'address'),
        ('localities', 'id'), ('localities', 'name'), ('localities', 'province_id'),
        ('provinces', 'id'), ('provinces', 'name')
), typed AS (
    SELECT *, column_name IN ('given_names', 'surnames', 'address', 'name') AS is_text
    FROM profiled
)
SELECT t.table_name, t.column_name,
    count(c.table_name) AS row_count,
    count(c.table_name) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (trim(value, ' ') = '') END AS blank_count,
    CASE WHEN is_text THEN max(length(value))::INTEGER END AS max_length
FROM typed t
LEFT JOIN cells c ON c.table_name = t.table_name AND c.column_name = t.column_name
GROUP BY t.table_name, t.column_name, is_text
