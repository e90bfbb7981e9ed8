SELECT Year, Category, SubCategory, CustomerName, sum(Cents)::DOUBLE AS TotalProfit
FROM enriched WHERE Year IS DISTINCT FROM 2023 GROUP BY ALL
UNION ALL
SELECT Year, Category, SubCategory, CustomerName, sum(Cents)::DOUBLE
FROM corrected_enriched WHERE Year = 2023 GROUP BY ALL
