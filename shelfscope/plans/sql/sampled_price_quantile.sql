WITH s AS (SELECT price FROM product_meta
  WHERE CAST(CAST(concat('0x', substr(md5(concat('102:', asin)), 1, 8)) AS BIGINT) AS DOUBLE) / 4294967296.0 < 0.1 AND (price IS NOT NULL AND NOT isnan(price)))
SELECT count(*)::BIGINT AS n, quantile_cont(price, 0.5) AS median FROM s
