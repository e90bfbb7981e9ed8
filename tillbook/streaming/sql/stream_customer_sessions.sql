WITH marked AS (
    SELECT CustomerID, ReceivedAt, Cents,
           ReceivedAt > lag(ReceivedAt) OVER (PARTITION BY CustomerID ORDER BY ReceivedAt)
                        + INTERVAL 30 MINUTES AS Resumes
    FROM lines WHERE CustomerID IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (Resumes) OVER (PARTITION BY CustomerID ORDER BY ReceivedAt) AS Visit
    FROM marked
)
SELECT CustomerID, min(ReceivedAt) AS SessionStart, max(ReceivedAt) AS SessionEnd,
       count(*) AS Lines, sum(Cents)::DOUBLE AS Profit
FROM numbered
GROUP BY CustomerID, Visit
