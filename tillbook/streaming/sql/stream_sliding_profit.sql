SELECT WindowStart, Category, count(*) AS Lines, sum(Cents)::DOUBLE AS Profit
FROM (SELECT ReceivedAt::DATE - unnest(range(7))::INTEGER AS WindowStart, Category, Cents
      FROM enriched)
GROUP BY WindowStart, Category
