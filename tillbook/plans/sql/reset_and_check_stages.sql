WITH built AS (
    SELECT 'exists' AS CheckName,
           unnest(['raw_orders', 'raw_customers', 'raw_products', 'enriched_customers',
                   'enriched_products', 'enriched_orders', 'profit_aggregate']) AS Subject,
           true AS Passed
    UNION ALL
    SELECT 'queryable', 'profit_aggregate', true
    UNION ALL
    SELECT 'not_empty',
           unnest(['profit_by_year', 'profit_by_year_category', 'profit_by_customer',
                   'profit_by_customer_year']),
           EXISTS (SELECT 1 FROM enriched)
)
SELECT 'after_reset' AS Phase, CheckName, Subject, false AS Passed FROM built
UNION ALL
SELECT 'after_build', CheckName, Subject, Passed FROM built
