WITH current_lines AS (
    SELECT *
    FROM stored_items
    QUALIFY row_number() OVER (
        PARTITION BY order_id, item_id, variation_id ORDER BY synced_at DESC, line_id DESC
    ) = 1
),
listings AS (
    SELECT
        l.item_id,
        l.currency_id,
        CAST(sum(quantity) AS BIGINT) AS units,
        sum(unit_price * quantity) AS gross,
        coalesce(
            sum((full_unit_price - unit_price) * quantity) FILTER (full_unit_price > unit_price), 0
        ) AS discount,
        sum(coalesce(sale_fee, 0) * quantity) AS fees
    FROM current_lines l
    JOIN stored_orders o USING (order_id)
    WHERE lower(o.status) = 'paid' AND unit_price IS NOT NULL
    GROUP BY ALL
)
SELECT *, gross - fees AS net, CAST(fees AS DOUBLE) / CAST(nullif(gross, 0) AS DOUBLE) AS fee_share
FROM listings
