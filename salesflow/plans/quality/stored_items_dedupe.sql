SELECT * EXCLUDE (raw_json), count(*) OVER line_key - 1 AS removed
FROM stored_items
WINDOW line_key AS (PARTITION BY order_id, item_id, variation_id)
QUALIFY row_number() OVER (line_key ORDER BY synced_at DESC, line_id DESC) = 1
