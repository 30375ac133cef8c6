SELECT folded_brand, brand, products, count(*) OVER (PARTITION BY folded_brand) AS spellings
FROM (
    SELECT rtrim(lower(brand), ' ') AS folded_brand, brand, count(*) AS products
    FROM product_meta WHERE brand IS NOT NULL GROUP BY brand
)
