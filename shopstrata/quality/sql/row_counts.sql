-- The number of rows of each raw table.
UNPIVOT (
    SELECT (SELECT count(*) FROM raw_customers) AS customers, (SELECT count(*) FROM raw_orders) AS orders,
           (SELECT count(*) FROM raw_order_items) AS order_items, (SELECT count(*) FROM raw_payments) AS payments,
           (SELECT count(*) FROM raw_products) AS products, (SELECT count(*) FROM raw_sellers) AS sellers,
           (SELECT count(*) FROM raw_geolocation) AS geolocation,
           (SELECT count(*) FROM raw_category_translation) AS category_translation,
           (SELECT count(*) FROM raw_reviews) AS reviews
) ON COLUMNS(*) INTO NAME tabela VALUE total
