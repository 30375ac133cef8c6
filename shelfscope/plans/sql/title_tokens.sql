SELECT asin, string_split(lower(title), ' ') AS titleArray FROM product_processed
