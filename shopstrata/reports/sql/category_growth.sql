-- Monthly growth of delivered revenue within each category.
SELECT *, lag(receita) OVER (PARTITION BY categoria ORDER BY ano_mes) AS receita_mes_anterior,
       (100 * (receita - receita_mes_anterior) / nullif(receita_mes_anterior, 0))::DECIMAL(38,10)::DECIMAL(24,2)
           AS crescimento_mom_pct
FROM (
    SELECT categoria, strftime(data_compra, '%Y-%m') AS ano_mes, coalesce(sum(price), 0)::DECIMAL(20,2) AS receita
    FROM ${sold_lines} WHERE year(data_compra) IN (2017, 2018) GROUP BY ALL
)
