WITH listed AS (
    SELECT 'customer' AS Side, CustomerID AS Id, count(*) AS Copies,
           count(DISTINCT (CustomerName, Country, Segment)) AS Variants,
           (SELECT count(*) FROM order_lines WHERE customer_id = CustomerID) AS Lines
    FROM customers GROUP BY CustomerID
    UNION ALL
    SELECT 'product', ProductID, count(*), count(DISTINCT (Category, SubCategory)),
           (SELECT count(*) FROM order_lines WHERE product_id = ProductID)
    FROM products GROUP BY ProductID
)
SELECT *, Lines * (Copies - 1) AS ExtraLines FROM listed WHERE Id IS NOT NULL AND Copies > 1
