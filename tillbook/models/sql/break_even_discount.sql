SELECT Category, SubCategory, count(*) AS Lines,
       regr_intercept(Profit / (Quantity * Price), Discount) AS Intercept,
       regr_slope(Profit / (Quantity * Price), Discount) AS Slope,
       CASE WHEN Slope < 0 THEN -Intercept / Slope END AS BreakEvenDiscount
FROM lines JOIN products USING (ProductID)
WHERE Quantity > 0 AND Price > 0 AND Discount IS NOT NULL AND Profit IS NOT NULL
GROUP BY Category, SubCategory
HAVING count(DISTINCT Discount) > 1
