-- Rows per non-null value of the columns that reports filter or group by.
SELECT tabela, column_name, value, count(*) AS qtd
FROM (
    SELECT 'raw_orders', 'order_status', order_status FROM raw_orders
    UNION ALL SELECT 'raw_payments', 'payment_type', payment_type FROM raw_payments
    UNION ALL SELECT 'raw_products', 'product_category_name', product_category_name FROM raw_products
    UNION ALL SELECT 'raw_customers', 'customer_state', customer_state FROM raw_customers
    UNION ALL SELECT 'raw_sellers', 'seller_state', seller_state FROM raw_sellers
    UNION ALL SELECT 'raw_geolocation', 'geolocation_state', geolocation_state FROM raw_geolocation
) AS cells(tabela, column_name, value)
WHERE value IS NOT NULL GROUP BY ALL
