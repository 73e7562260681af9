-- Sellers within 100 km and the nearest seller, by measuring the way to every seller.
WITH centres AS (SELECT * FROM ${prefix_centres}),
sites AS (SELECT DISTINCT seller_id, lat, lng FROM raw_sellers JOIN centres ON zip_prefix = seller_zip_code_prefix)
SELECT zip_prefix, customers,
       (SELECT count(*) FROM sites b WHERE ${great_circle_km} <= 100) AS sellers_within_100km,
       (SELECT min(${great_circle_km}) FROM sites b) AS nearest_seller_km
FROM (
    SELECT zip_prefix, lat, lng, count(DISTINCT customer_id) AS customers
    FROM raw_customers JOIN centres ON zip_prefix = customer_zip_code_prefix GROUP BY ALL
) a
