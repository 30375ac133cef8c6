WITH v AS (SELECT price FROM product_meta WHERE (price IS NOT NULL AND NOT isnan(price)))
SELECT unnest([0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]::DOUBLE[]) AS p,
  unnest(coalesce(quantile_cont(price, [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]), [NULL, NULL, NULL, NULL, NULL, NULL, NULL]::DOUBLE[])) AS value FROM v
