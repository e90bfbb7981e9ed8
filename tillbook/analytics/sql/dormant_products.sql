SELECT ProductID, count(ReceivedAt) AS Lines, max(OrderDate) AS LastOrderDate,
       sum(Cents)::DOUBLE AS Profit
FROM (SELECT DISTINCT ProductID FROM products WHERE ProductID IS NOT NULL)
LEFT JOIN lines USING (ProductID)
GROUP BY ProductID
HAVING count(*) FILTER (OrderDate >= DATE '2024-01-01') = 0
