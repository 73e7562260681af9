-- Customers with one order and with several.
SELECT count(*) AS total_clientes, sum((orders = 1)::INT)::BIGINT AS clientes_unico_pedido,
       sum((orders > 1)::INT)::BIGINT AS clientes_recompraram,
       (100 * avg((orders > 1)::INT))::DECIMAL(30,10)::DECIMAL(5,2) AS taxa_recompra_pct
FROM (SELECT count(*) AS orders FROM ${distinct_orders} GROUP BY cliente_id)
