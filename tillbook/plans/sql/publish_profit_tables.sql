SELECT Year, count(*) AS EnrichedRows,
       count(DISTINCT (Category, SubCategory, CustomerName)) AS AggregateRows,
       sum(Cents)::DOUBLE AS Profit
FROM enriched
GROUP BY Year
