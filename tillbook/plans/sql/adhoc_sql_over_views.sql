SELECT Country, Category, count(*) AS Lines, count(*) FILTER (Cents < 0) AS LossLines,
       (sum(Cents) FILTER (Cents < 0))::DOUBLE AS Losses
FROM enriched
GROUP BY Country, Category
