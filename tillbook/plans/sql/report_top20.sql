SELECT Report,
       row_number() OVER (
           PARTITION BY Report
           ORDER BY reports.Profit DESC NULLS LAST, CustomerName NULLS LAST, Year NULLS LAST,
                    Category NULLS LAST
       )::INTEGER AS Place,
       Year, Category, CustomerName, Profit::DOUBLE AS Profit
FROM reports
QUALIFY Place <= 20
