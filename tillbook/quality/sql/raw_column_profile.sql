WITH cells AS (
    SELECT 'order_lines' AS TableName, ColumnName, Value, Present
    FROM (SELECT *, 1 AS Present FROM order_lines UNION ALL BY NAME SELECT 0 AS Present)
    UNPIVOT INCLUDE NULLS (Value FOR ColumnName IN (
        order_id, order_date, ship_date, ship_mode, customer_id, product_id, price))
    UNION ALL
    SELECT 'customer_rows', ColumnName, Value, Present
    FROM (SELECT *, 1 AS Present FROM customer_rows UNION ALL BY NAME SELECT 0 AS Present)
    UNPIVOT INCLUDE NULLS (Value FOR ColumnName IN (
        customer_id, customer_name, country, segment, email, phone, notes))
    UNION ALL
    SELECT 'product_rows', ColumnName, Value, Present
    FROM (SELECT *, 1 AS Present FROM product_rows UNION ALL BY NAME SELECT 0 AS Present)
    UNPIVOT INCLUDE NULLS (Value FOR ColumnName IN (
        product_id, category, sub_category, product_name))
)
SELECT TableName, ColumnName,
       sum(Present)::BIGINT AS RowCount,
       count(*) FILTER (Value IS NULL AND Present = 1) AS NullValues,
       count(*) FILTER (Value = '') AS EmptyValues,
       count(*) FILTER (Value LIKE ' %' OR Value LIKE '% ') AS PaddedValues,
       count(DISTINCT Value) AS DistinctValues,
       max(length(Value))::INTEGER AS MaxLength
FROM cells
GROUP BY TableName, ColumnName
