SELECT Year, Category, SubCategory, CustomerName, sum(Cents)::DOUBLE AS TotalProfit
FROM enriched
GROUP BY ALL
