SELECT asin, salesRank, imUrl, categories, title, description, price, related, brand FROM product_meta ORDER BY asin LIMIT 5
