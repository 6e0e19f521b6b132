WITH sales AS (
    SELECT *, CAST(date_created AS DATE) AS day FROM stored_orders WHERE lower(status) = 'paid'
),
days AS (
    SELECT DISTINCT seller_id, currency_id, day FROM sales
)
SELECT
    d.seller_id,
    d.currency_id,
    d.day,
    count(*) FILTER (s.day > d.day - 7) AS sale_count,
    coalesce(sum(s.total_amount) FILTER (s.day > d.day - 7), 0) AS revenue,
    count(DISTINCT s.buyer_id) FILTER (s.day > d.day - 7) AS buyers,
    coalesce(sum(s.total_amount) FILTER (s.day <= d.day - 7), 0) AS previous_revenue
FROM days d
JOIN sales s
    ON s.seller_id = d.seller_id
    AND s.currency_id IS NOT DISTINCT FROM d.currency_id
    AND s.day BETWEEN d.day - 13 AND d.day
GROUP BY d.seller_id, d.currency_id, d.day
