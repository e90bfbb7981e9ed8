-- strip_accents stands in for Unicode decomposition. It differs for Hangul, which it leaves composed.
WITH forms AS (
    SELECT DISTINCT CustomerName AS Name,
           regexp_replace(lower(strip_accents(CustomerName)), '\PL', '', 'g') AS Form
    FROM customers
    WHERE Form <> ''
),
shortened AS (
    SELECT Name, Form, i, Form[:i - 1] || Form[i + 1:] AS Rest
    FROM (SELECT *, unnest(generate_series(1, length(Form))) AS i FROM forms)
),
matches AS (
    SELECT a.Name AS One, b.Name AS Other, 0 AS Distance FROM forms a JOIN forms b USING (Form)
    UNION ALL
    SELECT a.Name, b.Name, 1 FROM shortened a JOIN forms b ON a.Rest = b.Form
    UNION ALL
    SELECT a.Name, b.Name, 1 FROM shortened a JOIN shortened b USING (i, Rest)
)
SELECT least(One, Other) AS NameA, greatest(One, Other) AS NameB, min(Distance) AS Distance
FROM matches
WHERE One <> Other
GROUP BY ALL
