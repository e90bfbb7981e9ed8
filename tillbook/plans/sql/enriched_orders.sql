SELECT OrderID, OrderDate, CustomerID, CustomerName, Country, ProductID, Category, SubCategory,
       Cents::DOUBLE AS Profit
FROM enriched
