SELECT count(price)::BIGINT AS count, avg(price) AS mean, stddev_samp(price) AS std,
  quantile_cont(price, 0.5) AS median, min(price) AS min, max(price) AS max
FROM (SELECT CASE WHEN (price IS NOT NULL AND NOT isnan(price)) THEN price END AS price FROM product_meta)
