SELECT Year, Category,
       coalesce(sum(Given), 0)::DOUBLE AS ProfitBefore,
       coalesce(sum(Corrected), 0)::DOUBLE AS ProfitAfter,
       (coalesce(sum(Corrected), 0) - coalesce(sum(Given), 0))::DOUBLE AS Difference
FROM (
    SELECT Year, Category, Cents AS Given FROM enriched
    UNION ALL BY NAME
    SELECT Year, Category, Cents AS Corrected FROM corrected_enriched
)
GROUP BY Year, Category
