WITH labels(TableName, ColumnName, Value) AS (
    SELECT 'order_lines', 'ship_mode', ship_mode FROM order_lines
    UNION ALL SELECT 'customer_rows', 'country', country FROM customer_rows
    UNION ALL SELECT 'customer_rows', 'segment', segment FROM customer_rows
    UNION ALL SELECT 'product_rows', 'category', category FROM product_rows
    UNION ALL SELECT 'product_rows', 'sub_category', sub_category FROM product_rows
)
SELECT TableName, ColumnName, Value, count(*) AS Rows,
       first_value(Value) OVER spellings AS UsualValue,
       first_value(count(*)) OVER spellings AS UsualRows
FROM labels
WHERE Value IS NOT NULL
GROUP BY TableName, ColumnName, Value
WINDOW spellings AS (
    PARTITION BY TableName, ColumnName, lower(trim(Value, ' ')) ORDER BY count(*) DESC, Value
)
QUALIFY Value <> UsualValue
