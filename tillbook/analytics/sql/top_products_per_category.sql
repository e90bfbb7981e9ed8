WITH profits AS (
    SELECT Year, Category, ProductID, sum(Cents) AS Total
    FROM enriched GROUP BY ALL HAVING Total IS NOT NULL
)
SELECT Year, Category, 'best' AS Side,
       row_number() OVER (PARTITION BY Year, Category ORDER BY Total DESC, ProductID)::INTEGER
           AS Place,
       ProductID, Total::DOUBLE AS Profit
FROM profits QUALIFY Place <= 10
UNION ALL
SELECT Year, Category, 'worst',
       row_number() OVER (PARTITION BY Year, Category ORDER BY Total, ProductID)::INTEGER AS Place,
       ProductID, Total::DOUBLE
FROM profits QUALIFY Place <= 10
