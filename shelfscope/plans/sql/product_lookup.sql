SELECT * FROM product_meta WHERE asin = (SELECT min(asin) FROM product_meta)
