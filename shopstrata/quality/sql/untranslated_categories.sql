-- Products and sales of each category that lacks an English name.
SELECT p.product_category_name,
       CASE WHEN p.product_category_name IS NULL THEN 'no_category'
            WHEN t.product_category_name IS NULL THEN 'not_listed' ELSE 'no_english_name' END AS cause,
       count(DISTINCT product_id) AS products, count(order_id) AS items_sold,
       coalesce(sum(price), 0)::DECIMAL(20,2) AS revenue
FROM (SELECT DISTINCT * FROM raw_products) p
LEFT JOIN raw_category_translation t ON p.product_category_name = t.product_category_name
LEFT JOIN (SELECT DISTINCT * FROM raw_order_items) USING (product_id)
WHERE product_category_name_english IS NULL GROUP BY ALL
