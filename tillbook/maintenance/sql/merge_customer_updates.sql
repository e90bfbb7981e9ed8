WITH latest AS (
    SELECT customer_id AS CustomerID, customer_name AS CustomerName, country AS Country,
           segment AS Segment, changed_at AS ChangedAt
    FROM customer_updates
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC
    ) = 1
)
SELECT *, 'updated' AS Outcome FROM latest SEMI JOIN starting_customers USING (CustomerID)
UNION ALL
SELECT *, 'inserted' FROM latest ANTI JOIN starting_customers USING (CustomerID)
UNION ALL
SELECT *, NULL, 'kept' FROM starting_customers ANTI JOIN latest USING (CustomerID)
