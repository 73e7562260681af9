-- Freight and delivery days per 250 km between seller and customer.
WITH centres AS (SELECT * FROM ${prefix_centres})
SELECT (250 * floor(${great_circle_km} / 250))::INT AS band_km, count(*) AS qtd_itens,
       avg(freight_value)::DECIMAL(30,10)::DECIMAL(10,2) AS mean_freight,
       avg(dias_entrega)::DECIMAL(30,10)::DECIMAL(10,2) AS media_dias_entrega
FROM (SELECT DISTINCT * FROM ${timed_deliveries})
JOIN (SELECT DISTINCT * FROM raw_orders JOIN raw_customers USING (customer_id)) USING (order_id)
JOIN (SELECT DISTINCT * FROM raw_order_items) USING (order_id)
LEFT JOIN (SELECT DISTINCT * FROM raw_sellers) USING (seller_id)
LEFT JOIN centres a ON a.zip_prefix = customer_zip_code_prefix
LEFT JOIN centres b ON b.zip_prefix = seller_zip_code_prefix
GROUP BY band_km
