SELECT Year, Category, SubCategory, CustomerName, sum(Cents)::DOUBLE AS TotalProfit,
       max(year(ReceivedAt))::INTEGER AS LastBatch
FROM enriched
GROUP BY ALL
