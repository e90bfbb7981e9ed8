SELECT CustomerID, CustomerName, Country, Segment FROM customers
