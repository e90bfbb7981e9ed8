WITH changes AS (
    SELECT * FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
)
SELECT Year, CASE WHEN c.update_id IS NULL THEN s.Segment ELSE c.segment END AS Segment,
       count(*) AS Lines, sum(Cents)::DOUBLE AS Profit
FROM lines l
ASOF LEFT JOIN changes c ON c.customer_id = l.CustomerID AND c.changed_at <= OrderDate::TIMESTAMP
LEFT JOIN starting_customers s USING (CustomerID)
GROUP BY ALL
