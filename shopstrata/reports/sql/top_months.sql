-- The fifteen months with most orders.
SELECT ano_mes, count(*) AS qtd_pedidos, strftime(min(data_compra), '%B/%Y') AS mes_extenso
FROM ${distinct_orders} GROUP BY ano_mes ORDER BY qtd_pedidos DESC, ano_mes LIMIT 15
