WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY ProductID) AS Orders FROM basket_items
)
SELECT a.ProductID AS ProductA, b.ProductID AS ProductB, count(*) AS Together,
       a.Orders AS OrdersA, b.Orders AS OrdersB,
       count(*) * (SELECT count(DISTINCT OrderID) FROM basket_items) / (a.Orders * b.Orders) AS Lift
FROM counted a JOIN counted b ON a.OrderID = b.OrderID AND a.ProductID < b.ProductID
GROUP BY a.ProductID, b.ProductID, a.Orders, b.Orders
HAVING Together >= 3
