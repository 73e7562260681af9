-- The ten sellers with most revenue.
SELECT seller_id, seller_state AS estado_vendedor, seller_city AS cidade_vendedor,
       count(DISTINCT order_id) AS qtd_pedidos, count(*) AS qtd_itens_vendidos,
       sum(price)::DECIMAL(15,2) AS receita_total, avg(price)::DECIMAL(30,10)::DECIMAL(10,2) AS ticket_medio
FROM raw_order_items JOIN raw_sellers USING (seller_id)
GROUP BY ALL ORDER BY receita_total DESC NULLS LAST, seller_id LIMIT 10
