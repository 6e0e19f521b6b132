WITH holdings AS (
    SELECT DISTINCT coalesce('cart ' || pack_id, 'order ' || order_id) AS basket, item_id
    FROM stored_items
    JOIN stored_orders USING (order_id)
    WHERE lower(status) = 'paid'
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS frequency FROM holdings
)
SELECT
    a.item_id AS item_a,
    b.item_id AS item_b,
    count(*) AS baskets,
    a.frequency AS baskets_a,
    b.frequency AS baskets_b,
    count(*) * (SELECT count(DISTINCT basket) FROM holdings) / (a.frequency * b.frequency) AS lift
FROM counted a
JOIN counted b ON a.basket = b.basket AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.frequency, b.frequency
HAVING count(*) >= 2
