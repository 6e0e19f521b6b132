WITH current_lines AS (
    SELECT *
    FROM stored_items
    QUALIFY row_number() OVER (
        PARTITION BY order_id, item_id, variation_id ORDER BY synced_at DESC, line_id DESC
    ) = 1
),
prices AS (
    SELECT
        item_id,
        l.currency_id,
        unit_price,
        date_created,
        line_id,
        unit_price IS DISTINCT FROM lag(unit_price) OVER (
            PARTITION BY item_id, l.currency_id ORDER BY date_created, line_id
        ) AS is_new
    FROM current_lines l
    JOIN stored_orders USING (order_id)
    WHERE unit_price IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (is_new) OVER (
            PARTITION BY item_id, currency_id ORDER BY date_created, line_id
        ) AS spell_no
    FROM prices
)
SELECT
    item_id,
    currency_id,
    spell_no,
    unit_price,
    lag(unit_price) OVER (PARTITION BY item_id, currency_id ORDER BY spell_no) AS previous_price,
    min(date_created) AS first_at,
    max(date_created) AS last_at,
    count(*) AS line_count
FROM numbered
GROUP BY item_id, currency_id, spell_no, unit_price
