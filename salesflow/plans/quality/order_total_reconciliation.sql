WITH current_lines AS (
    SELECT *
    FROM stored_items
    QUALIFY row_number() OVER (
        PARTITION BY order_id, item_id, variation_id ORDER BY synced_at DESC, line_id DESC
    ) = 1
),
compared AS (
    SELECT
        order_id,
        count(line_id) AS line_count,
        total_amount,
        CASE WHEN count(unit_price) = count(line_id) THEN sum(unit_price * quantity) END AS lines_amount,
        CASE
            WHEN count(seller_id) = 0 THEN 'no_order'
            WHEN line_count = 0 THEN 'no_lines'
            WHEN bool_or(l.currency_id != o.currency_id) THEN 'mixed_currency'
            WHEN total_amount = lines_amount THEN 'match'
            WHEN total_amount != lines_amount THEN 'mismatch'
            ELSE 'unknown'
        END AS verdict
    FROM stored_orders o
    FULL JOIN current_lines l USING (order_id)
    GROUP BY order_id, total_amount
)
SELECT
    * EXCLUDE (verdict),
    CASE WHEN verdict IN ('match', 'mismatch') THEN total_amount - lines_amount END AS difference,
    verdict
FROM compared
