SELECT OrderDate,
       count(*) FILTER (NOT Late) AS OnTimeLines,
       (sum(Cents) FILTER (NOT Late))::DOUBLE AS OnTimeProfit,
       count(*) FILTER (Late) AS LateLines,
       (sum(Cents) FILTER (Late))::DOUBLE AS LateProfit
FROM (SELECT OrderDate, Cents, coalesce(ReceivedAt::DATE - OrderDate > 7, false) AS Late FROM lines)
GROUP BY OrderDate
