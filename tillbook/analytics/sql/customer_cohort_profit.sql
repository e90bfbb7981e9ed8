WITH placed AS (
    SELECT CustomerID, OrderDate, Cents,
           date_trunc('month', min(OrderDate) OVER (PARTITION BY CustomerID))::DATE AS CohortMonth
    FROM lines WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL
),
cells AS (
    SELECT CohortMonth, date_diff('month', CohortMonth, OrderDate)::INTEGER AS MonthsSince,
           count(DISTINCT CustomerID) AS Customers, sum(Cents)::DOUBLE AS Profit
    FROM placed GROUP BY ALL
)
SELECT CohortMonth, c.MonthsSince, c.Customers, c.Customers / f.Customers AS Retention, c.Profit
FROM cells c JOIN cells f USING (CohortMonth)
WHERE f.MonthsSince = 0
