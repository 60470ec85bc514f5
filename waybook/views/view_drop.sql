SELECT 'view' AS object_name, true AS existed_before, false AS exists_after,
    NULL::BIGINT AS rows_after
UNION ALL SELECT 'customers', true, true, count(*) FROM customers
UNION ALL SELECT 'sales_orders', true, true, count(*) FROM sales_orders
UNION ALL SELECT 'shipments', true, true, count(*) FROM shipments
UNION ALL SELECT 'localities', true, true, count(*) FROM localities
UNION ALL SELECT 'provinces', true, true, count(*) FROM provinces
