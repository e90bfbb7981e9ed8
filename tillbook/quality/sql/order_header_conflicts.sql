SELECT OrderID, count(*) AS Lines, count(DISTINCT [CustomerID]) AS Customers,
       count(DISTINCT [OrderDate]) AS OrderDates, count(DISTINCT [ShipMode]) AS ShipModes
FROM lines
WHERE OrderID IS NOT NULL
GROUP BY OrderID
HAVING greatest(Customers, OrderDates, ShipModes) > 1
