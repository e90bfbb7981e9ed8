SELECT ProductID, Category, SubCategory FROM products
