SELECT (3 - grouping(Year) - grouping(Category) - grouping(SubCategory))::INTEGER AS Depth,
       Year, Category, SubCategory, count(*) AS Lines, sum(Cents)::DOUBLE AS Profit
FROM enriched
GROUP BY ROLLUP (Year, Category, SubCategory)
HAVING count(*) > 0
