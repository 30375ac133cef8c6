SELECT asin, salesRank, imUrl, categories, title, description, price, related, brand, u FROM (SELECT *, CAST(CAST(concat('0x', substr(md5(concat('102:', asin)), 1, 8)) AS BIGINT) AS DOUBLE) / 4294967296.0 AS u FROM product_meta) WHERE u < 0.1
