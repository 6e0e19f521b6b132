WITH current_lines AS (
    SELECT *
    FROM stored_items
    QUALIFY row_number() OVER (
        PARTITION BY order_id, item_id, variation_id ORDER BY synced_at DESC, line_id DESC
    ) = 1
),
listings AS (
    SELECT
        o.seller_id,
        l.item_id,
        first(l.title ORDER BY l.title IS NULL, l.synced_at DESC, l.line_id DESC) AS title,
        CAST(sum(l.quantity) AS BIGINT) AS units,
        count(DISTINCT order_id) AS sale_count
    FROM current_lines l
    JOIN stored_orders o USING (order_id)
    WHERE lower(o.status) = 'paid'
    GROUP BY ALL
)
SELECT
    seller_id,
    CAST(row_number() OVER (PARTITION BY seller_id ORDER BY units DESC, item_id) AS INTEGER) AS place,
    item_id,
    title,
    units,
    sale_count
FROM listings
QUALIFY place <= 10
