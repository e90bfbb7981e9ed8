SELECT Year, ShipMode, count(*) AS Lines, avg(Days) AS MeanDays,
       list(Days ORDER BY Days)[(count(*) * 50 + 99) // 100] AS MedianDays,
       list(Days ORDER BY Days)[(count(*) * 95 + 99) // 100] AS P95Days,
       max(Days) AS MaxDays
FROM (SELECT Year, ShipMode, (ShipDate - OrderDate)::INTEGER AS Days FROM lines)
WHERE Days >= 0
GROUP BY Year, ShipMode
