WITH sales AS (
    SELECT o.*, s.site_id, CAST(date_trunc('month', o.date_created) AS DATE) AS month
    FROM stored_orders o
    LEFT JOIN stored_sellers s USING (seller_id)
    WHERE lower(o.status) = 'paid'
)
SELECT
    CASE grouping(site_id, month) WHEN 0 THEN 'month' WHEN 1 THEN 'site' ELSE 'currency' END AS level,
    currency_id,
    site_id,
    month,
    count(*) AS sale_count,
    count(DISTINCT seller_id) AS sellers,
    coalesce(sum(total_amount), 0) AS revenue
FROM sales
GROUP BY currency_id, ROLLUP (site_id, month)
