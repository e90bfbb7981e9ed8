-- Named subqueries on which the statements in the sql folders build (DuckDB).
WITH
customers AS (
    SELECT customer_id AS CustomerID, customer_name AS CustomerName, country AS Country,
           segment AS Segment
    FROM customer_rows
),
products AS (
    SELECT product_id AS ProductID, category AS Category, sub_category AS SubCategory
    FROM product_rows
),
starting_customers AS (
    SELECT * FROM customers
    WHERE CustomerID IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY CustomerID
        ORDER BY CustomerName NULLS LAST, Country NULLS LAST, Segment NULLS LAST
    ) = 1
),
-- Typed order lines. Cents goes through text, so that 1.005 is the decimal it looks like.
lines AS (
    SELECT row_id AS RowID, order_id AS OrderID,
           CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4}')
                     AND order_date NOT LIKE '%0000'
                THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS OrderDate,
           CASE WHEN regexp_full_match(ship_date, '\d\d?/\d\d?/\d{4}')
                     AND ship_date NOT LIKE '%0000'
                THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS ShipDate,
           ship_mode AS ShipMode, customer_id AS CustomerID, product_id AS ProductID,
           quantity AS Quantity,
           CASE WHEN regexp_full_match(l.price, ' *[+-]?(\d+\.?\d*|\.\d+) *%*')
                THEN rtrim(l.price, '%')::DOUBLE END AS Price,
           discount AS Discount, profit AS Profit,
           coalesce(NOT regexp_full_match(l.price, ' *[+-]?(\d+\.?\d*|\.\d+) *%*'), false) AS BadPrice,
           received_at AS ReceivedAt,
           year(OrderDate)::INTEGER AS Year,
           CASE WHEN abs(l.profit) < 0.001 THEN 0
                ELSE l.profit::VARCHAR::DECIMAL(38, 2) END AS Cents
    FROM order_lines l
),
enriched AS (
    SELECT * FROM lines JOIN customers USING (CustomerID) JOIN products USING (ProductID)
),
reports AS (
    SELECT 'year' AS Report, Year, NULL::VARCHAR AS Category, NULL::VARCHAR AS CustomerName,
           sum(Cents) AS Profit
    FROM enriched GROUP BY Year
    UNION ALL
    SELECT 'year_category', Year, Category, NULL, sum(Cents) FROM enriched GROUP BY Year, Category
    UNION ALL
    SELECT 'customer', NULL, NULL, CustomerName, sum(Cents) FROM enriched GROUP BY CustomerName
    UNION ALL
    SELECT 'customer_year', Year, NULL, CustomerName, sum(Cents)
    FROM enriched GROUP BY CustomerName, Year
),
latest_corrections AS (
    SELECT * FROM order_corrections
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
),
corrected_rows AS (
    SELECT * EXCLUDE (received_at), false AS corrected
    FROM order_lines ANTI JOIN latest_corrections USING (row_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, is_delete, changed_at), true AS corrected
    FROM latest_corrections WHERE NOT is_delete
),
corrected_lines AS (
    SELECT customer_id AS CustomerID, product_id AS ProductID, corrected,
           CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4}')
                     AND order_date NOT LIKE '%0000'
                THEN year(try_strptime(order_date, '%d/%m/%Y'))::INTEGER END AS Year,
           CASE WHEN abs(profit) < 0.001 THEN 0 ELSE profit::VARCHAR::DECIMAL(38, 2) END AS Cents
    FROM corrected_rows
),
corrected_enriched AS (
    SELECT * FROM corrected_lines JOIN customers USING (CustomerID) JOIN products USING (ProductID)
),
basket_items AS (
    SELECT DISTINCT OrderID, ProductID FROM lines
    WHERE OrderID IS NOT NULL AND ProductID IS NOT NULL
)
