SELECT CustomerName, sum(Cents)::DOUBLE AS Profit FROM enriched GROUP BY CustomerName
