SELECT 'stored_items' AS table_name, 'BASE TABLE' AS table_type, 1 AS sort_no, count(*) AS row_count
FROM stored_items
UNION ALL
SELECT 'stored_orders', 'BASE TABLE', 2, count(*) FROM stored_orders
UNION ALL
SELECT 'stored_sellers', 'BASE TABLE', 3, count(*) FROM stored_sellers
UNION ALL
SELECT 'paid_orders', 'VIEW', 4, count(*) FROM stored_orders WHERE lower(status) = 'paid'
