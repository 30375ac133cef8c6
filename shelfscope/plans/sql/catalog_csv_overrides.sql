SELECT nullif(asin, '') AS asin, nullif(salesRank, '') AS salesRank, nullif(imUrl, '') AS imUrl, nullif(categories, '') AS categories, nullif(title, '') AS title, nullif(description, '') AS description, price, nullif(related, '') AS related, nullif(brand, '') AS brand FROM product_meta
