SELECT 'raw_orders' AS Stage, count(*) AS RowCount FROM order_lines
UNION ALL SELECT 'raw_customers', count(*) FROM customer_rows
UNION ALL SELECT 'raw_products', count(*) FROM product_rows
UNION ALL SELECT 'enriched_customers', count(*) FROM customers
UNION ALL SELECT 'enriched_products', count(*) FROM products
UNION ALL SELECT 'enriched_orders', count(*) FROM enriched
UNION ALL SELECT 'profit_aggregate', count(*)
          FROM (SELECT DISTINCT Year, Category, SubCategory, CustomerName FROM enriched)
UNION ALL SELECT 'profit_by_year', count(*) FROM reports WHERE Report = 'year'
UNION ALL SELECT 'profit_by_year_category', count(*) FROM reports WHERE Report = 'year_category'
UNION ALL SELECT 'profit_by_customer', count(*) FROM reports WHERE Report = 'customer'
UNION ALL SELECT 'profit_by_customer_year', count(*) FROM reports WHERE Report = 'customer_year'
