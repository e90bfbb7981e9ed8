WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.ProductID AS Giver, b.ProductID AS Taker,
           count(*) / sum(count(*)) OVER (PARTITION BY a.ProductID) AS Share
    FROM basket_items a JOIN basket_items b ON a.OrderID = b.OrderID AND a.ProductID <> b.ProductID
    GROUP BY a.ProductID, b.ProductID
),
scores AS (
    SELECT 0 AS Iteration, Giver AS ProductID, count(*) AS Neighbours, count(*) OVER () AS Linked,
           1 / Linked AS Score
    FROM links GROUP BY Giver
    UNION ALL
    SELECT Iteration + 1, Taker, count(*), Linked, 0.15 / Linked + 0.85 * sum(Score * Share)
    FROM scores JOIN links ON Giver = ProductID
    WHERE Iteration < 20
    GROUP BY Iteration, Taker, Linked
)
SELECT ProductID, Neighbours, Score FROM scores WHERE Iteration = 20
