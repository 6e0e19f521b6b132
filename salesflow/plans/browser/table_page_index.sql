WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY item_id, variation_id NULLS FIRST, line_id) - 1 AS place
    FROM stored_items
)
SELECT
    place // 250 + 1 AS page_no,
    min(place) AS row_offset,
    count(*) AS row_count,
    first(item_id ORDER BY place) AS first_item_id,
    first(variation_id ORDER BY place) AS first_variation_id,
    first(line_id ORDER BY place) AS first_line_id,
    last(line_id ORDER BY place) AS last_line_id
FROM numbered
GROUP BY page_no
