SELECT coalesce(nullif(concat_ws(',', CASE grouping(Year) WHEN 0 THEN 'Year' END,
                                      CASE grouping(Country) WHEN 0 THEN 'Country' END,
                                      CASE grouping(Segment) WHEN 0 THEN 'Segment' END), ''),
                'total') AS GroupedBy,
       Year, Country, Segment, count(DISTINCT OrderID) AS Orders,
       count(DISTINCT CustomerID) AS Customers, sum(Cents)::DOUBLE AS Profit
FROM enriched
GROUP BY CUBE (Year, Country, Segment)
HAVING count(*) > 0
