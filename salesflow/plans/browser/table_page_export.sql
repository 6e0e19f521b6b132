SELECT row_number() OVER (ORDER BY date_created DESC, order_id) AS row_no, *
FROM stored_orders
QUALIFY row_no BETWEEN 101 AND 150
