-- Categories ranked by delivered revenue and by items.
SELECT categoria, count(*) AS qtd_vendida, coalesce(sum(price), 0)::DECIMAL(20,2) AS receita_total,
       (100 * receita_total / nullif(sum(receita_total) OVER (), 0))::DECIMAL(30,10)::DECIMAL(18,2) AS revenue_pct,
       (rank() OVER (ORDER BY receita_total DESC))::INT AS revenue_rank,
       (rank() OVER (ORDER BY qtd_vendida DESC))::INT AS volume_rank
FROM ${sold_lines} GROUP BY categoria
