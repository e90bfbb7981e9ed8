SELECT Year, count(*) AS Lines, count(*) FILTER (corrected) AS CorrectedLines,
       sum(Cents)::DOUBLE AS Profit
FROM corrected_lines
GROUP BY Year
