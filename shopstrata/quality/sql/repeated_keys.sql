-- Keys that occur in more than one row.
SELECT tabela, key_value, count(*) AS copies, count(DISTINCT content) AS variants
FROM (
    SELECT 'raw_customers' AS tabela, customer_id AS key_value, t::VARCHAR AS content FROM raw_customers t
    UNION ALL SELECT 'raw_orders', order_id, t::VARCHAR FROM raw_orders t
    UNION ALL SELECT 'raw_order_items', order_id || '/' || order_item_id, t::VARCHAR FROM raw_order_items t
    UNION ALL SELECT 'raw_payments', order_id || '/' || payment_sequential, t::VARCHAR FROM raw_payments t
    UNION ALL SELECT 'raw_products', product_id, t::VARCHAR FROM raw_products t
    UNION ALL SELECT 'raw_sellers', seller_id, t::VARCHAR FROM raw_sellers t
    UNION ALL SELECT 'raw_category_translation', product_category_name, t::VARCHAR FROM raw_category_translation t
    UNION ALL SELECT 'raw_reviews', review_id, t::VARCHAR FROM raw_reviews t
)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
