-- Delivered items, revenue, mean price and share for every category.
SELECT categoria, count(*) AS qtd_vendida, sum(price)::DECIMAL(20,2) AS receita_total,
       avg(price)::DECIMAL(30,10)::DECIMAL(14,6) AS preco_medio,
       (100 * qtd_vendida / sum(qtd_vendida) OVER ())::DECIMAL(30,10)::DECIMAL(5,2) AS percentual
FROM ${sold_lines} GROUP BY categoria
