SELECT (count(*) > 0)::INTEGER AS dangling, count(*)::BIGINT AS dangling_rows
FROM user_reviews r WHERE NOT EXISTS (SELECT 1 FROM product_meta p WHERE p.asin = r.asin) OR r.asin IS NULL
