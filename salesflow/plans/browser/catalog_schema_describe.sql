WITH objects (table_name, table_type, sort_no, row_count) AS (
    SELECT 'order_details', 'BASE TABLE', 1, count(*) FROM order_details
    UNION ALL SELECT 'order_pages', 'BASE TABLE', 2, count(*) FROM order_pages
    UNION ALL SELECT 'sync_runs', 'BASE TABLE', 3, count(*) FROM sync_runs
    UNION ALL SELECT 'failed_pages', 'VIEW', 4, count(*) FROM order_pages WHERE http_status IS DISTINCT FROM 200
), described (table_name, column_no, column_name, data_type) AS (
    SELECT table_name, ordinal_position, column_name,
           CASE data_type
               WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
               ELSE lower(data_type)
           END
    FROM information_schema.columns
    UNION ALL VALUES ('failed_pages', 1, 'page_id', 'bigint'),
                     ('failed_pages', 2, 'run_id', 'bigint'),
                     ('failed_pages', 3, 'http_status', 'int')
)
SELECT table_name, table_type, sort_no, column_no, column_name, data_type, row_count
FROM objects JOIN described USING (table_name)
