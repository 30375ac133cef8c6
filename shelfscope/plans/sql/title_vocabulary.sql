SELECT w AS word, count(*)::BIGINT AS occurrences
FROM (SELECT unnest(string_split(lower(title), ' ')) AS w FROM product_processed WHERE title IS NOT NULL)
GROUP BY w HAVING count(*) >= 100
