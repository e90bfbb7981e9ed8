WITH profits AS (
    SELECT CustomerID, coalesce(sum(Cents), 0) AS Total FROM enriched GROUP BY CustomerID
)
SELECT CustomerID, Total::DOUBLE AS Profit,
       rank() OVER (ORDER BY Total DESC) AS ProfitRank,
       (sum(Total) OVER (ORDER BY Total DESC))::DOUBLE AS CumulativeProfit,
       CumulativeProfit / nullif(sum(Total) OVER (), 0)::DOUBLE AS CumulativeShare
FROM profits
