-- Growth along a table "months" of ano_mes and pedidos, which the enclosing statement provides.
SELECT ano_mes, pedidos, lag(pedidos) OVER (ORDER BY ano_mes) AS pedidos_mes_anterior,
       pedidos - pedidos_mes_anterior AS variacao_absoluta,
       try_cast((100 * variacao_absoluta / pedidos_mes_anterior)::DECIMAL(30,10) AS DECIMAL(6,2)) AS crescimento_mom_pct
FROM months WHERE ano_mes BETWEEN '2017-01' AND '2018-12'
