-- Volume, reliability and mean score of every seller.
WITH shipments AS (
    SELECT seller_id, order_id, order_status, count(*) AS items, sum(price) AS revenue,
           bool_or(order_delivered_carrier_date > shipping_limit_date) AS late
    FROM (SELECT DISTINCT * FROM raw_order_items) JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
    GROUP BY ALL
)
SELECT seller_id, count(order_id) AS qtd_pedidos, coalesce(sum(items), 0)::BIGINT AS qtd_itens,
       coalesce(sum(revenue), 0)::DECIMAL(20,2) AS receita_total,
       count(*) FILTER (order_status = 'canceled') AS canceled_orders, count(*) FILTER (late) AS late_handovers,
       avg(score)::DECIMAL(30,10)::DECIMAL(5,2) AS nota_media
FROM (SELECT DISTINCT seller_id FROM raw_sellers) LEFT JOIN shipments USING (seller_id)
LEFT JOIN (SELECT order_id, min(score) AS score FROM ${scored_reviews} GROUP BY order_id) USING (order_id)
GROUP BY seller_id
