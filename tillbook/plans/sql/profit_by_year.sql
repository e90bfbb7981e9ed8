SELECT Year, sum(Cents)::DOUBLE AS Profit FROM enriched GROUP BY Year
