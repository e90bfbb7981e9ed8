WITH names AS (SELECT CustomerID, min(CustomerName) AS CustomerName FROM customers GROUP BY ALL),
labels AS (
    SELECT * FROM products
    QUALIFY row_number() OVER (
        PARTITION BY ProductID ORDER BY Category NULLS LAST, SubCategory NULLS LAST
    ) = 1
)
SELECT Year, Category, SubCategory, CustomerName, sum(Cents)::DOUBLE AS TotalProfit,
       count(*) AS Lines
FROM lines LEFT JOIN names USING (CustomerID) LEFT JOIN labels USING (ProductID)
GROUP BY ALL
