WITH RECURSIVE contacts AS (
    SELECT customer_id AS Id, lower(trim(email, ' ')) AS Contact
    FROM customer_rows WHERE email LIKE '%@%' AND customer_id IS NOT NULL
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS Digits
    FROM customer_rows WHERE length(Digits) >= 7 AND customer_id IS NOT NULL
),
reached AS (
    SELECT CustomerID, CustomerID AS Other FROM starting_customers
    UNION
    SELECT CustomerID, b.Id
    FROM reached JOIN contacts a ON a.Id = Other JOIN contacts b USING (Contact)
),
persons AS (SELECT CustomerID, min(Other) AS PersonID FROM reached GROUP BY CustomerID),
profits AS (SELECT CustomerID, sum(Cents) AS Profit FROM lines GROUP BY CustomerID)
SELECT CustomerID, PersonID,
       count(*) OVER (PARTITION BY PersonID) AS Accounts,
       (sum(Profit) OVER (PARTITION BY PersonID))::DOUBLE AS PersonProfit
FROM persons LEFT JOIN profits USING (CustomerID)
