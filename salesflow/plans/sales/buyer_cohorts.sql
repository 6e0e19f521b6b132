WITH purchases AS (
    SELECT
        seller_id,
        buyer_id,
        CAST(date_trunc('month', date_created) AS DATE) AS month,
        min(month) OVER (PARTITION BY seller_id, buyer_id) AS cohort
    FROM stored_orders
    WHERE lower(status) = 'paid' AND buyer_id IS NOT NULL
),
counts AS (
    SELECT
        seller_id,
        cohort,
        CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
        count(DISTINCT buyer_id) AS buyers
    FROM purchases
    GROUP BY ALL
)
SELECT later.*, start.buyers AS cohort_size, later.buyers / start.buyers AS retention
FROM counts later
JOIN counts start USING (seller_id, cohort)
WHERE start.months_later = 0
