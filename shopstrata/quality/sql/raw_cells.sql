-- Every value of every raw table as text, nulls included.
SELECT 'raw_customers' AS tabela, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_sellers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sellers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_geolocation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_geolocation)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_category_translation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_category_translation)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_reviews)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
