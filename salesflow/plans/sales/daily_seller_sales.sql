SELECT
    seller_id,
    currency_id,
    CAST(date_created AS DATE) AS day,
    count(*) AS order_count,
    count(*) FILTER (lower(status) = 'paid') AS sale_count,
    count(*) FILTER (lower(status) = 'cancelled') AS cancelled_count,
    coalesce(sum(total_amount) FILTER (lower(status) = 'paid'), 0) AS revenue,
    coalesce(sum(paid_amount) FILTER (lower(status) = 'paid'), 0) AS collected,
    count(DISTINCT buyer_id) FILTER (lower(status) = 'paid') AS buyers
FROM stored_orders
GROUP BY ALL
