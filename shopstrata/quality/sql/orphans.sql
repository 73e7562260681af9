-- Null and unknown keys of each link between tables.
SELECT child_table, child_column, count(link) AS child_rows, count(link) - count(key) AS null_rows,
       count(key) FILTER (known IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key) FILTER (known IS NOT TRUE) AS orphan_keys
FROM (VALUES
    (1, 'raw_orders', 'customer_id'), (2, 'raw_order_items', 'product_id'), (3, 'raw_order_items', 'seller_id'),
    (4, 'raw_order_items', 'order_id'), (5, 'raw_payments', 'order_id'), (6, 'raw_reviews', 'order_id'),
    (7, 'raw_customers', 'customer_zip_code_prefix'), (8, 'raw_sellers', 'seller_zip_code_prefix')
) AS links(number, child_table, child_column)
LEFT JOIN (
    SELECT 1 AS link, customer_id AS key, customer_id IN (SELECT customer_id FROM raw_customers) AS known
    FROM raw_orders
    UNION ALL SELECT 2, product_id, product_id IN (SELECT product_id FROM raw_products) FROM raw_order_items
    UNION ALL SELECT 3, seller_id, seller_id IN (SELECT seller_id FROM raw_sellers) FROM raw_order_items
    UNION ALL SELECT 4, order_id, order_id IN (SELECT order_id FROM raw_orders) FROM raw_order_items
    UNION ALL SELECT 5, order_id, order_id IN (SELECT order_id FROM raw_orders) FROM raw_payments
    UNION ALL SELECT 6, order_id, order_id IN (SELECT order_id FROM raw_orders) FROM raw_reviews
    UNION ALL SELECT 7, customer_zip_code_prefix,
        customer_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM raw_geolocation) FROM raw_customers
    UNION ALL SELECT 8, seller_zip_code_prefix,
        seller_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM raw_geolocation) FROM raw_sellers
) ON link = number
GROUP BY child_table, child_column
