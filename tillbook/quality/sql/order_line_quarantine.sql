WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4}')
                     AND order_date NOT LIKE '%0000'
                THEN try_strptime(order_date, '%d/%m/%Y') END AS ordered,
           CASE WHEN regexp_full_match(ship_date, '\d\d?/\d\d?/\d{4}')
                     AND ship_date NOT LIKE '%0000'
                THEN try_strptime(ship_date, '%d/%m/%Y') END AS shipped
    FROM order_lines
)
SELECT row_id AS RowID, order_id AS OrderID, received_at AS ReceivedAt,
       concat_ws(
           ',',
           CASE WHEN row_id IS NULL OR order_id IS NULL OR customer_id IS NULL
                     OR product_id IS NULL THEN 'missing_id' END,
           CASE WHEN ordered IS NULL THEN 'bad_order_date' END,
           CASE WHEN ship_date IS NOT NULL AND shipped IS NULL THEN 'bad_ship_date' END,
           CASE WHEN shipped < ordered THEN 'ship_before_order' END,
           CASE WHEN NOT regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+) *%*')
                THEN 'bad_price' END,
           CASE WHEN profit IS NULL THEN 'missing_profit' END
       ) AS Reasons
FROM dated
WHERE Reasons <> ''
