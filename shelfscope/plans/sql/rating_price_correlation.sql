WITH pts AS (SELECT r.overall AS x, p.price AS y FROM user_reviews r JOIN product_meta p ON r.asin = p.asin
             WHERE r.overall IS NOT NULL AND NOT isnan(r.overall) AND p.price IS NOT NULL AND NOT isnan(p.price))
SELECT count(*)::BIGINT AS pairs, CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation FROM pts
