SELECT Category,
       CASE WHEN Discount <= 0 THEN 'none' WHEN Discount <= 0.2 THEN 'low'
            WHEN Discount <= 0.4 THEN 'medium' ELSE 'high' END AS Band,
       count(*) AS Lines, count(*) FILTER (Cents < 0) AS LossLines,
       sum(Quantity * Price * (1 - Discount)) AS Revenue, sum(Cents)::DOUBLE AS Profit,
       sum(Cents)::DOUBLE / nullif(Revenue, 0) AS Margin
FROM enriched
WHERE Quantity > 0 AND Price IS NOT NULL AND Discount IS NOT NULL AND Cents IS NOT NULL
GROUP BY Category, Band
