SELECT count(*)::BIGINT AS count_total, avg(CASE WHEN (price IS NOT NULL AND NOT isnan(price)) THEN price END) AS mean_price FROM product_meta
