WITH imp AS (
  SELECT p.asin,
    CASE WHEN (p.price IS NOT NULL AND NOT isnan(p.price)) THEN p.price ELSE f.mean_fill END AS meanImputedPrice,
    CASE WHEN (p.price IS NOT NULL AND NOT isnan(p.price)) THEN p.price ELSE f.median_fill END AS medianImputedPrice,
    CASE WHEN p.title IS NULL OR p.title = '' THEN 'unknown' ELSE p.title END AS unknownImputedTitle
  FROM product_meta p, (SELECT avg(price) AS mean_fill, quantile_disc(price, 0.5) AS median_fill
                        FROM product_meta WHERE (price IS NOT NULL AND NOT isnan(price))) f)
SELECT asin, meanImputedPrice, medianImputedPrice, unknownImputedTitle FROM imp
