WITH used AS (
    SELECT 'customer' AS Side, CustomerID AS Id, Cents FROM lines
    UNION ALL SELECT 'product', ProductID, Cents FROM lines
),
known AS (
    SELECT 'customer' AS Side, CustomerID AS Id FROM customers
    UNION ALL SELECT 'product', ProductID FROM products
)
SELECT Side, Id, count(*) AS Lines, sum(Cents)::DOUBLE AS Profit,
       (SELECT min(k.Id) FROM known k
        WHERE k.Side = used.Side AND lower(trim(k.Id, ' ')) = lower(trim(used.Id, ' '))) AS NearMatch
FROM used ANTI JOIN known USING (Side, Id)
GROUP BY Side, Id
