SELECT CustomerName, CustomerID,
       count(*) OVER (PARTITION BY CustomerName) AS Customers,
       sum(Cents)::DOUBLE AS Profit,
       (sum(sum(Cents)) OVER (PARTITION BY CustomerName))::DOUBLE AS NameProfit
FROM enriched
WHERE CustomerName IS NOT NULL
GROUP BY CustomerName, CustomerID
QUALIFY Customers > 1
