SELECT
    row_number() OVER (ORDER BY last_updated NULLS LAST, order_id) AS row_no,
    order_id,
    seller_id,
    status,
    total_amount,
    last_updated
FROM stored_orders
WHERE last_updated IS NULL OR (last_updated, order_id) > (TIMESTAMP '2025-11-28', 0)
QUALIFY row_no <= 5000
