SELECT *, count(*) OVER (PARTITION BY row_id) AS deliveries
FROM order_lines
WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY row_id
    ORDER BY received_at DESC, order_id DESC NULLS LAST, order_date DESC NULLS LAST,
             ship_date DESC NULLS LAST, ship_mode DESC NULLS LAST, customer_id DESC NULLS LAST,
             product_id DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST,
             discount DESC NULLS LAST, profit DESC NULLS LAST
) = 1
