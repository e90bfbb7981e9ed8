WITH states AS (
    SELECT *, NULL::TIMESTAMP AS ValidFrom FROM starting_customers
    UNION ALL
    SELECT customer_id, customer_name, country, segment, changed_at
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
),
versions AS (
    SELECT * FROM states
    QUALIFY [CustomerName, Country, Segment] IS DISTINCT FROM lag([CustomerName, Country, Segment])
            OVER (PARTITION BY CustomerID ORDER BY ValidFrom NULLS FIRST)
)
SELECT CustomerID, (row_number() OVER timeline)::INTEGER AS Version, CustomerName, Country, Segment,
       ValidFrom, lead(ValidFrom) OVER timeline AS ValidTo
FROM versions
WINDOW timeline AS (PARTITION BY CustomerID ORDER BY ValidFrom NULLS FIRST)
