WITH RECURSIVE held AS MATERIALIZED (
    SELECT DISTINCT OrderID, SubCategory
    FROM basket_items JOIN products USING (ProductID) WHERE SubCategory IS NOT NULL
),
total AS (SELECT count(DISTINCT OrderID) AS AllBaskets FROM held),
-- Each frequent set once for every basket that contains it, grown by one larger member at a time.
contained AS (
    SELECT DISTINCT OrderID, []::VARCHAR[] AS Members FROM held
    UNION ALL
    SELECT OrderID, list_append(Members, SubCategory)
    FROM contained JOIN held USING (OrderID)
    WHERE len(Members) = 0 OR SubCategory > Members[-1]
    QUALIFY count(*) OVER (PARTITION BY Members, SubCategory)
            >= greatest(5, (SELECT (AllBaskets + 499) // 500 FROM total))
)
SELECT Members AS SubCategories, len(Members)::INTEGER AS SetSize, count(*) AS Baskets,
       count(*) / (SELECT AllBaskets FROM total) AS Support
FROM contained
WHERE len(Members) > 0
GROUP BY Members
