SELECT RowID, OrderID, OrderDate, ShipDate, ShipMode, CustomerID, ProductID, Quantity, Price,
       Discount, Profit, BadPrice
FROM lines
