WITH yearly AS (
    SELECT Year, Category, SubCategory, sum(Cents) AS Profit
    FROM enriched WHERE Year IS NOT NULL GROUP BY ALL
)
SELECT y.Year, y.Category, y.SubCategory, y.Profit::DOUBLE AS Profit,
       p.Profit::DOUBLE AS PriorProfit,
       (y.Profit - p.Profit)::DOUBLE / nullif(abs(p.Profit), 0)::DOUBLE AS Growth
FROM yearly y
LEFT JOIN yearly p
       ON p.Year = y.Year - 1
      AND p.Category IS NOT DISTINCT FROM y.Category
      AND p.SubCategory IS NOT DISTINCT FROM y.SubCategory
