SELECT 'review_ratings' AS table_name, count(*)::BIGINT AS row_count FROM review_ratings
UNION ALL SELECT 'product_meta', count(*)::BIGINT FROM product_meta
UNION ALL SELECT 'product_processed', count(*)::BIGINT FROM product_processed
UNION ALL SELECT 'ml_features_train', count(*)::BIGINT FROM ml_features_train
UNION ALL SELECT 'ml_features_test', count(*)::BIGINT FROM ml_features_test
