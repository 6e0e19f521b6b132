-- For Latin letters, dropping case and accents equals the primary level of the Unicode collation.
WITH current_lines AS (
    SELECT *
    FROM stored_items
    QUALIFY row_number() OVER (
        PARTITION BY order_id, item_id, variation_id ORDER BY synced_at DESC, line_id DESC
    ) = 1
),
spellings AS (
    SELECT seller_id, sku AS spelling, count(*) AS lines, sum(quantity) AS units
    FROM current_lines
    JOIN stored_orders USING (order_id)
    WHERE sku != ''
    GROUP BY ALL
)
SELECT
    seller_id,
    first(spelling ORDER BY lines DESC, spelling) AS sku,
    count(*) AS spellings,
    CAST(sum(lines) AS BIGINT) AS line_count,
    CAST(sum(units) AS BIGINT) AS units
FROM spellings
GROUP BY seller_id, strip_accents(lower(spelling))
