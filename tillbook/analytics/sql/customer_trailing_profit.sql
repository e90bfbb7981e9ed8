WITH daily AS (
    SELECT CustomerID, OrderDate, coalesce(sum(Cents), 0) AS Total
    FROM lines WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL GROUP BY ALL
)
SELECT CustomerID, OrderDate, Total::DOUBLE AS DayProfit,
       (sum(Total) OVER (timeline RANGE INTERVAL 89 DAYS PRECEDING))::DOUBLE AS TrailingProfit,
       (sum(Total) OVER (PARTITION BY CustomerID, year(OrderDate) ORDER BY OrderDate))::DOUBLE
           AS YearToDateProfit,
       (OrderDate - lag(OrderDate) OVER timeline)::INTEGER AS DaysSincePrevious
FROM daily
WINDOW timeline AS (PARTITION BY CustomerID ORDER BY OrderDate)
