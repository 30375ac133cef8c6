SELECT count(price)::BIGINT AS n, quantile_disc(price, 0.5) AS median
FROM (SELECT CASE WHEN (price IS NOT NULL AND NOT isnan(price)) THEN price END AS price FROM product_meta)
