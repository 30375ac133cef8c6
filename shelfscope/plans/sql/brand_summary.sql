SELECT brand, count(*)::BIGINT AS products, count(p)::BIGINT AS priced_products, avg(p) AS mean_price, min(p) AS min_price, max(p) AS max_price
FROM (SELECT brand, CASE WHEN (price IS NOT NULL AND NOT isnan(price)) THEN price END AS p FROM product_meta WHERE brand IS NOT NULL) GROUP BY brand
