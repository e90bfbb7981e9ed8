WITH weighted AS (
    SELECT Year, coalesce(Cents, 0) AS Cents,
           (SELECT count(*) FROM customer_rows WHERE customer_id = CustomerID)
           * (SELECT count(*) FROM product_rows WHERE product_id = ProductID) AS Times
    FROM lines
)
SELECT Year,
       count(*) AS SourceLines,
       count(*) FILTER (Times = 0) AS DroppedLines,
       sum(greatest(Times - 1, 0))::BIGINT AS ExtraLines,
       sum(Times)::BIGINT AS ReportedLines,
       sum(Cents)::DOUBLE AS SourceProfit,
       sum(CASE WHEN Times = 0 THEN Cents ELSE 0 END)::DOUBLE AS DroppedProfit,
       sum(Cents * greatest(Times - 1, 0))::DOUBLE AS ExtraProfit,
       sum(Cents * Times)::DOUBLE AS ReportedProfit
FROM weighted
GROUP BY Year
