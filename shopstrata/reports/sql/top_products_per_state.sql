-- The ten products with most delivered items in each state.
SELECT estado, (row_number() OVER (PARTITION BY estado ORDER BY count(*) DESC, product_id))::INT AS product_rank,
       product_id, count(*) AS qtd_vendida,
       (100 * count(*) / sum(count(*)) OVER (PARTITION BY estado))::DECIMAL(30,10)::DECIMAL(5,2) AS percentual
FROM raw_order_items JOIN ${staged_orders} USING (order_id)
WHERE status = 'delivered' AND product_id IS NOT NULL
GROUP BY estado, product_id QUALIFY product_rank <= 10
