WITH neighbours AS (
    SELECT lag(row_id) OVER (ORDER BY row_id) AS Below, row_id AS Above
    FROM (SELECT DISTINCT row_id FROM order_lines WHERE row_id IS NOT NULL)
)
SELECT Below + 1 AS FirstMissing, Above - 1 AS LastMissing, Above - 1 - Below AS Missing
FROM neighbours
WHERE Below + 1 < Above
